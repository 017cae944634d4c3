"""Ingest vendor JSON responses into one typed daily table per network."""
