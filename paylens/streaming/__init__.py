"""Continuous loads of raw insert rows with Structured Streaming."""
