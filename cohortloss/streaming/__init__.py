"""Structured Streaming jobs over arriving servicing rows."""
