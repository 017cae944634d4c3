"""Data sources: tables, reporting APIs, landed and staged files, and databases."""
