"""Structured Streaming jobs that update tables incrementally, including arbitrarily late data."""
