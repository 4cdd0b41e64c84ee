"""Batch ETL jobs. Each is safe to rerun after a failure."""
