"""Structured Streaming queries for incremental warehouse loads and continuously updated reports."""
