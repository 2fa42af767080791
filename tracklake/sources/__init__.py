"""Data sources and sinks: tables, CSV folders, topics and committed outputs."""
