"""Readers and writers of the lake's tables: landed JSONL, bronze Parquet and the input tables."""
