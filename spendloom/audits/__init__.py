"""Reconciliation and data quality checks that explain mismatched or unreliable metrics."""
