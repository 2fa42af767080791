"""Column expressions for CSV, JSON, numbers, timestamps, keys and vectors."""
