"""Structured Streaming jobs over calendar snapshots arriving as files."""
