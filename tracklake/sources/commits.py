"""Atomic commits for job outputs.

A job writes to a hidden staging folder and renames it on success, so a failure never corrupts
earlier output and readers never see a partial write. Each output has one writer at a time.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracklake.errors import MissingInputError
from tracklake.sources import storage


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path in ``parent`` that readers ignore, and delete it on exit."""
    path = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = storage.resolve_path(spark, path)
        fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class CommitStore:
    """Commits stored as ``<label>=<number>`` subfolders, which Spark reads as partitions."""

    spark: SparkSession
    folder: str
    label: str

    def numbers(self) -> list[int]:
        """Return the commit numbers in ascending order."""
        name_parts = (
            name.partition("=") for name in storage.list_names(self.spark, self.folder)
        )
        return sorted(
            int(number) for label, _, number in name_parts if label == self.label
        )

    def latest(self) -> int | None:
        """Return the highest commit number, or ``None`` if there are no commits."""
        return max(self.numbers(), default=None)

    def has(self, number: int) -> bool:
        """Return whether commit ``number`` exists."""
        return storage.exists(self.spark, self.path(number))

    def path(self, number: int) -> str:
        """Return the path of commit ``number``."""
        return f"{self.folder}/{self.label}={number}"

    @contextmanager
    def add(self, number: int) -> Iterator[str]:
        """Yield a staging path and commit it as ``number`` if the block succeeds."""
        with staging_folder(self.spark, self.folder) as staging_path:
            yield staging_path
            storage.move(self.spark, {staging_path: self.path(number)})

    def read(self, schema: str, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the Parquet data of the given commits, or of all commits by default."""
        reader = self.spark.read.schema(f"{schema}, {self.label} bigint")
        if numbers is None:
            return reader.parquet(storage.ensure_folder(self.spark, self.folder)).drop(
                self.label
            )
        reader = reader.option("basePath", self.folder)
        return reader.parquet(*map(self.path, numbers)).drop(self.label)


def create_version(spark: SparkSession, folder: str) -> AbstractContextManager[str]:
    """Provide a staging path and commit it as the next version in ``folder`` if the block succeeds.

    Earlier versions stay readable for jobs that are still using them.
    """
    versions = CommitStore(spark, folder, "version")
    return versions.add((versions.latest() or 0) + 1)


def get_current_version(
    spark: SparkSession, folder: str, description: str
) -> tuple[int, str]:
    """Return the number and path of the latest version in ``folder``.

    Raises ``MissingInputError`` with ``description`` in the message if no version exists.
    """
    versions = CommitStore(spark, folder, "version")
    latest_version = versions.latest()
    if latest_version is None:
        raise MissingInputError(f"Cannot find {description} at {folder}")
    return latest_version, versions.path(latest_version)


def replace_table(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as the new version of the Parquet table in ``folder``, and read it back."""
    spark = df.sparkSession
    with create_version(spark, folder) as path:
        df.write.partitionBy(*partition_by).parquet(path)
    _, path = get_current_version(spark, folder, "the table")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_current_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of a table written by :func:`replace_table`."""
    _, path = get_current_version(spark, folder, "the table")
    return spark.read.parquet(path)
