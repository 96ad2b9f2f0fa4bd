"""Structured Streaming jobs: topic ingest, running totals and ingest latency."""
