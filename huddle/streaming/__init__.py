"""Structured Streaming jobs: upserts, deduplication, running aggregates, scoring, ingest."""
