"""Structured Streaming jobs over the change feed, ownership records and report requests."""
