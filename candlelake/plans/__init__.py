"""Composed jobs: hour-range validation, raw-to-bronze loads, silver and gold maintenance."""
