"""Structured Streaming jobs: feed landing, continuous bronze and silver, live bars and monitors."""
