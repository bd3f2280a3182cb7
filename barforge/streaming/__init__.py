"""Structured Streaming jobs over landed bar lines."""
