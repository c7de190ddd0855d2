"""Structured Streaming jobs over landed pages and the published log."""
