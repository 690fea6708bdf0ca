"""Structured Streaming jobs that update stored tables and accept arbitrarily late data."""
