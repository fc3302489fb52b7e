"""Structured Streaming jobs over the same raw records."""
