"""Readers: landed pages, raw JSON lines, the published log, the registry and the post table."""
