"""Readers and writers: Parquet tables, CSV, wrapped JSON, text and snapshots."""
