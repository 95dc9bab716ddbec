"""Structured Streaming jobs over the post log."""
