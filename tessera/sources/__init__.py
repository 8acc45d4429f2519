"""Readers and writers: parquet tables, CSV, JSON lines and the message feed."""
