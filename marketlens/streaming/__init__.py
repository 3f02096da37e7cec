"""Structured Streaming jobs over arriving order extracts."""
