"""Continuous ingest of the click log with Structured Streaming."""
