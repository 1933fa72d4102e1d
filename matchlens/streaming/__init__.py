"""Structured Streaming versions of the ingest and decompression jobs."""
