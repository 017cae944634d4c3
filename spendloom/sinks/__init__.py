"""Data sinks: date-partitioned tables and delimited files. All writes are idempotent."""
