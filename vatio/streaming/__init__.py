"""Structured Streaming jobs: file ingest, closed-window export and counts, forecast refresh."""
