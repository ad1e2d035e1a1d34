"""Readers and writers: declared-schema table scans, CSV files, partner feeds, sinks."""
