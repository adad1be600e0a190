"""Structured Streaming pipelines over delivered citation files."""
