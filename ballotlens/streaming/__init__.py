"""Structured Streaming jobs: archive ingest, session upserts and running
reports over arriving log lines."""
