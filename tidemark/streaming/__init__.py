"""Structured Streaming jobs: incremental ingest, live revenue, stream dedupe and live counts."""
