"""Structured Streaming versions of ingestion and the per-state answers."""
