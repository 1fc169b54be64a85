"""Structured Streaming versions of ingestion and validation counters."""
