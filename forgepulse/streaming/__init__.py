"""Structured Streaming forms of the hook jobs."""
