"""Spark jobs that ingest daily ad network reports and measure paid install cost and revenue."""

__version__ = "0.1.0"
