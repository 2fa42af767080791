"""Predefined pipelines that run the jobs and operators on a folder of Parquet tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate outputs, such as
topics, batches or models, are written to a new folder under ``spark.checkpoint.dir``.

The ``*_sql`` modules hold DuckDB reference queries that the tests use to verify exact results.
"""
