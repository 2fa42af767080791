"""Intermediate tables that survive executor loss and are deleted when an operator finishes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tracklake.sources import storage
from tracklake.sources.workspace import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Some tables pack megabytes into a row, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


class ScratchDir:
    """A new folder under ``spark.checkpoint.dir`` that lasts for one ``with`` block.

    Whatever is to be read after the block must have been checkpointed or collected inside it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._folder = new_scratch_path(spark, label)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        storage.ensure_folder(self.spark, self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._folder)

    def new_path(self, name: str) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{next(self._numbers)}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as a Parquet table and clean up its upstream shuffle files."""
        path = self.new_path(name)
        with _shuffle_cleanup_enabled(self.spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read again."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def _remove(self, path: str) -> None:
        fs, hadoop_path = storage.resolve_path(self.spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the caller that enabled it disables it, so concurrent threads restore the original value.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
