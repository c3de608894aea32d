"""Structured Streaming ingest of envelope files, one file per micro-batch."""
