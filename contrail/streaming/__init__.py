"""Streaming ingest and continuously updated reports."""
