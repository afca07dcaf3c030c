"""Structured Streaming jobs over exports that keep arriving."""
