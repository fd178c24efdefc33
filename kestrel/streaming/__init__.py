"""Structured Streaming pipelines and their message transport."""
