"""Helpers for listings, renames and small JSON files on any Hadoop-compatible file system."""

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tracklake.errors import MissingInputError

_MAX_CONCURRENT_RENAMES = 16


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``MissingInputError`` with ``description``."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder at ``path`` if the path does not exist, and return ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob ``pattern``."""
    fs, hadoop_path = resolve_path(spark, f"{folder}/{pattern}")
    return [entry.getPath().toString() for entry in fs.globStatus(hadoop_path)]


def move(
    spark: SparkSession, targets: Mapping[str, str], *, replace: bool = False
) -> None:
    """Rename each source path to its target within a single file system.

    An existing target raises ``FileExistsError`` unless ``replace`` is set to overwrite it.
    """
    if not targets:
        return
    fs, _ = resolve_path(spark, next(iter(targets)))
    path_class = _get_hadoop_fs_class(spark, "Path")

    def rename(source: str, target: str) -> None:
        source_path = path_class(source)
        target_path = path_class(target)
        if not fs.exists(target_path):
            if not fs.rename(source_path, target_path):
                raise OSError(f"Could not rename {source} to {target}")
        elif replace:
            _rename_with_overwrite(spark, fs, source_path, target_path)
        else:
            raise FileExistsError(
                f"{target} exists already; is another job writing there?"
            )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, targets, targets.values()))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small ``value`` to a new JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def _rename_with_overwrite(
    spark: SparkSession, fs: JavaObject, *paths: JavaObject
) -> None:
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(*paths, options)


def _get_hadoop_fs_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")
