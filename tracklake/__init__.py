"""Spark jobs that ingest music tracks from CSV exports, train models and serve requests."""

__version__ = "0.1.0"
