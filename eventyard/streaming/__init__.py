"""Structured Streaming versions of the ingest and of incrementally kept reports."""
