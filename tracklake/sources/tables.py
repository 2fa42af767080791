"""Batch and streaming readers for the Parquet tables of a data folder, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.schema import MESSAGE_SCHEMA, REQUEST_SCHEMA, TRACK_SCHEMA
from tracklake.sources import storage

SCHEMAS = {
    "tracks": TRACK_SCHEMA,
    "track_messages": MESSAGE_SCHEMA,
    "export_files": "file_name string, content string",
    "batch_files": "file_name string, content string",
    "api_requests": REQUEST_SCHEMA,
    "listener_ratings": (
        "rating_id bigint, user_id bigint, track_id string, rating double, rated_at timestamp_ntz"
    ),
    "user_factors": "user_id bigint, features array<float>",
    "item_factors": "track_id string, features array<float>",
    "genre_labels": "label_index bigint, genre string",
    "cluster_centres": "cluster_id bigint, centre array<double>, divisor array<double>",
}

# Model artifact tables that hold multiple releases, identified by release_name.
SCHEMAS |= {
    f"release_{artifact}": f"row_id bigint, release_name string, {columns}"
    for artifact, columns in {
        "user_factors": SCHEMAS["user_factors"],
        "item_factors": SCHEMAS["item_factors"],
        "centres": SCHEMAS["cluster_centres"],
        "genre_labels": SCHEMAS["genre_labels"],
        "genre_trees": (
            "split_feature array<int>, threshold array<double>, leaf_shares array<double>"
        ),
    }.items()
}

# Schema of Spark's binaryFile source, which only lists files unless content is selected.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_MICRO_BATCH_BYTES_PER_CORE = 512 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream all of table ``name`` in rate-limited micro-batches, in no particular order."""
    path = table_path(data_dir, name)
    return stream_files(spark, path, SCHEMAS[name], **get_rate_limit_options(spark))


def stream_requests(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream requests from the Parquet or JSON Lines files that land at ``path``."""
    storage.require_path(spark, path, "the requests")
    return stream_files(
        spark, path, REQUEST_SCHEMA, file_format, **get_rate_limit_options(spark)
    )


def get_rate_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return file stream options that split a backlog into micro-batches sized to the cluster."""
    return {
        "maxBytesPerTrigger": spark.sparkContext.defaultParallelism
        * _MICRO_BATCH_BYTES_PER_CORE
    }


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: int,
) -> DataFrame:
    """Stream a single file or a folder that receives new files."""
    if storage.is_file(spark, path):
        # A file stream requires a folder or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS, **options).load(path)
