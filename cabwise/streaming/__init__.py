"""Incremental jobs over arriving attendance rows (Structured Streaming)."""
