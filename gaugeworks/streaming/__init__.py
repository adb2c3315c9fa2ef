"""Structured Streaming jobs over delivered compliance lines."""
