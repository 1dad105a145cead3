"""Structured Streaming jobs that ingest each new file exactly once."""
