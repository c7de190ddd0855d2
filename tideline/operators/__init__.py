"""DataFrame-to-DataFrame operators of the ingest and of the log."""
