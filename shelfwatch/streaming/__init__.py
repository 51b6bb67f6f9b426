"""Structured Streaming versions of ingest and change capture."""
