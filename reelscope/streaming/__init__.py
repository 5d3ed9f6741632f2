"""Structured Streaming jobs over the ratings stream."""
