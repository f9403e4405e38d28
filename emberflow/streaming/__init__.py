"""Structured Streaming forms of the keyed operators and the stream jobs."""
