"""Structured Streaming jobs over the extracts arriving as files."""
