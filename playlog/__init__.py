"""Ingest, store and analyse music playback events with PySpark."""

__version__ = "0.1.0"
