"""Helpers for running kernels on bounded Arrow batches, and other shared DataFrame utilities."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    shiftrightunsigned,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.llm.kernels.arrays import chunk_slices, run_start_mask

Columns = Mapping[str, Any]

# Kernels allocate tens of bytes of arrays per byte of input text.
CHUNK_BYTES = 2**20

# A broadcast hash table of this many ids takes about 64 MB on each executor.
MAX_BROADCAST_IDS = 2_000_000

# No kernel processes more text than this at a time, so larger batches have no benefit.
BATCH_BYTES = 6 * 2**20

_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at ``BATCH_BYTES``, unless a limit is already configured.

    Spark's default lets a batch of texts grow to 64 MB. The JVM and each Python worker hold
    several off-heap copies of it, and retain that memory for later tasks.
    """
    if spark.conf.get(_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_KEY, BATCH_BYTES)


def make_text_udf(
    kernel: Callable[[pa.Array], Columns], schema: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in a vectorized Arrow UDF that maps a text column to a struct column."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(_byte_lengths(texts), CHUNK_BYTES):
                yield pa.record_batch(
                    kernel(texts[chunk]), arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    return text_udf


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct_col)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches and return its output as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield from pa.table(columns, arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to chunks of rows containing about ``chunk_bytes`` of ``text`` each."""
    return map_partitions(
        df,
        lambda batches: map(kernel, iter_chunks(batches, "text", chunk_bytes)),
        schema,
    )


def map_packed_rows(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to one row at a time, where each row holds a packed block of data."""

    def process_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            kernel(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        )

    return map_partitions(df, process_rows, schema)


def map_partition_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[..., Iterable[Columns]],
    schema: str,
    secondary_sort: Sequence[str | Column] = (),
) -> DataFrame:
    """Group each partition by the integer ``keys`` and call ``kernel(*key, batches)`` per group.

    The caller controls the partitioning, and therefore whether a group can span partitions.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            group_starts = np.flatnonzero(
                np.any([run_start_mask(column) for column in key_columns], axis=0)
            )
            for start, end in pairwise([*group_starts.tolist(), len(batch)]):
                yield [int(column[start]) for column in key_columns], batch[start:end]

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from kernel(*key, map(itemgetter(1), group))

    return map_partitions(
        df.sortWithinPartitions(*keys, *secondary_sort), process_groups, schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` in ``column``."""
    for batch in batches:
        for chunk in chunk_slices(_byte_lengths(batch[column]), chunk_bytes):
            yield batch[chunk]


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda computed: body(computed))[0]


def uniform(*columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sample_at_most(
    df: DataFrame, num_rows: int, sample_size: int, sample_key: Column
) -> DataFrame:
    """Sample up to ``sample_size`` of ``num_rows`` rows, taking the lowest uniform ``sample_key``.

    A prefilter keeps only slightly more rows than needed, so each task sends few to the limit.
    """
    return (
        df.where(sample_key < oversampling_fraction(sample_size, num_rows))
        .orderBy(sample_key)
        .limit(sample_size)
    )


def oversampling_fraction(sample_size: int, num_rows: int) -> float:
    """Return a sampling fraction that yields at least ``sample_size`` rows with high probability."""
    return (sample_size + 6 * sample_size**0.5 + 20) / max(num_rows, 1)


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a ``semi`` or ``anti`` join against a materialized column of ``ids``.

    If ``ids`` is small enough, it is broadcast to avoid shuffling ``df``.
    """
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    (left_key,), right_key = ids.columns, temp_column_name()
    ids = ids.toDF(right_key)
    return df.join(
        broadcast(ids) if can_broadcast else ids, col(left_key) == col(right_key), how
    )


def _byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()
