"""Structured Streaming jobs over the trip feed, and the snapshot tables they
publish to."""
