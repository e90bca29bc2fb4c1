"""Structured Streaming jobs that ingest trip files from an input folder."""
