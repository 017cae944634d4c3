"""Parsing rules and build jobs for the funnel table and its derived tables."""
