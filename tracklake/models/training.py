"""Shared utilities for model training."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
)

from tracklake.sources.workspace import materialize

# Seed shared by all models to make training reproducible.
SEED = 42

# Each MLlib fit caches its own deserialized copy of the rows. Larger tables are fitted from blocks.
MAX_CACHED_ROWS = 100_000

_MIN_ROWS_PER_TASK = 16_000
_MAX_ROWS_PER_TASK = 2_000_000


def get_training_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count: one per core, unless partitions would be too small or large.

    Each extra partition adds shuffle and merge overhead to every iteration.
    """
    preferred_count = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(1, preferred_count, math.ceil(row_count / _MAX_ROWS_PER_TASK))


def repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort training rows deterministically, based only on their values.

    Training samples rows by position. With a fixed order, a partition recomputed after executor
    loss yields the same sample, and the same rows give the same model regardless of storage
    layout. Duplicate rows are counted first and then distributed across all partitions.
    """
    num_partitions = get_training_partition_count(df.sparkSession, row_count)
    columns = df.columns
    copy_count = col("_copies")
    salt = col("_turn")
    salts = explode(sequence(lit(0), least(copy_count, lit(num_partitions)) - 1))
    salted_df = (
        df.groupBy(*columns).agg(count("*").alias("_copies")).withColumn("_turn", salts)
    )
    partitioned_df = salted_df.repartitionById(
        num_partitions, pmod(F.hash(*columns) + salt, num_partitions).cast("int")
    )
    repeated_rows = array_repeat(
        struct(*columns), ceil((copy_count - salt) / num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions(*columns).select(inline(repeated_rows))


def is_large(row_count: int) -> bool:
    """Return whether the dataset is large enough to train from stored blocks instead of MLlib."""
    return row_count > MAX_CACHED_ROWS


def materialize_blocks(df: DataFrame) -> DataFrame:
    """Materialize one binary ``block`` per batch of rows for iterative training.

    All columns must share one numeric type. Each block has a stable ``number``, so random
    sampling seeded with it is reproducible on retry.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([column.to_numpy() for column in batch.columns])
            yield pa.record_batch({"block": [values.tobytes()]})

    blocks = df.mapInArrow(serialize_batches, "block binary")
    return materialize(blocks.withColumn("number", monotonically_increasing_id()))
