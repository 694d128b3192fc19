"""Sinks: upsert and insert-only Parquet tables, and tables in external stores."""
