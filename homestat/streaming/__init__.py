"""Incremental ingest of arriving monthly extract files, and a live county summary."""
