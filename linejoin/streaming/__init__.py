"""Structured Streaming forms of the joins."""
