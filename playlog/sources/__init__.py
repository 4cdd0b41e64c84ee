"""Data sources and sinks: Parquet tables, topics and databases."""
