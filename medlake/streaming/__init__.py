"""Structured Streaming jobs over treatment payment messages."""
