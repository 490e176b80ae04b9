"""Streaming and incremental ingest of monthly extract files."""
