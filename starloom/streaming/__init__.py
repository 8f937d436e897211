"""Incremental loads of arriving fact rows with Structured Streaming."""
