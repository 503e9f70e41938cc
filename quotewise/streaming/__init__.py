"""Structured Streaming forms of the raw load and the cleaned-layer refresh."""
