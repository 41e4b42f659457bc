"""Structured Streaming jobs over arriving export lines."""
