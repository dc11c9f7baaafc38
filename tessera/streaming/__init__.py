"""Structured Streaming versions of the ingest, search and count jobs."""
