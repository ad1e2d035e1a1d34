"""Structured Streaming jobs: keyed upsert of arriving records, hourly counts, partner files."""
