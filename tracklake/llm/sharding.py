"""Assign documents to shards with jump consistent hashing (Lamping and Veach, 2014)."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tracklake.errors import UnusableInputError
from tracklake.functions.arrays import count_below, number_array
from tracklake.operators.positions import number_rows
from tracklake.session import get_parallelism
from tracklake.sources.workspace import materialize

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)

_SLICES_PER_TASK = 8
_MAX_BROADCAST_SLICES = 1_000_000

# Slices up to this size are not worth splitting, regardless of skew.
_SMALL_ROW_COUNT = 1000


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last jump target below ``num_shards``."""
    shard_ids = np.zeros(len(keys), dtype=np.int32)
    active = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active):
        states = states * _MULTIPLIER + 1
        targets = (shard_ids[active] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < num_shards
        active = active[in_range]
        states = states[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of ``key``. Adding a shard only moves keys to the new shard.

    The key is hashed as a string, so widening its type does not change its shard. Null is treated
    like any other key.
    """
    if num_shards < 1:
        raise UnusableInputError(f"There must be at least one shard, not {num_shards}")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(key.cast("string")))


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, based only on ``key``, and ``slot``, a gapless zero-based index within it.

    Slots are ordered by a hash of ``doc_id``, which randomises each shard's order for training. The
    hash range is split into slices that are counted and then numbered independently. If a hot key
    or ID makes a slice exceed the average rows per task, that slice is split further. ``docs`` is
    read more than once and must be deterministic.

    Rows with the same ``doc_id`` and key, including nulls, get adjacent slots in the same shard, in
    arbitrary order. Other columns do not affect the assignment and are passed through.
    """
    num_tasks = get_parallelism(docs.sparkSession)
    order_bits = 63 - num_shards.bit_length()
    slice_bits = max(1, (_SLICES_PER_TASK * num_tasks // num_shards).bit_length())
    order_hash = xxhash64(lit("slot"), col("doc_id").cast("string"))
    sort_key = shiftleft(col("shard").cast("bigint"), order_bits)
    sort_key += shiftrightunsigned(order_hash, 64 - order_bits)
    shard = shard_for_key(col(key), num_shards).alias("shard")
    sharded = docs.select(struct("*").alias("row"), "doc_id", shard).withColumn(
        "place", sort_key
    )
    sharded = sharded.withColumn("slice", shiftright("place", order_bits - slice_bits))

    slice_sizes = materialize(sharded.groupBy("slice").count())
    shard_window = Window.partitionBy(shiftright("slice", slice_bits)).orderBy("slice")
    offset = F.sum("count").over(shard_window) - col("count")
    offsets = slice_sizes.select("slice", offset.alias("start"))
    if num_shards * 2**slice_bits <= _MAX_BROADCAST_SLICES:
        offsets = broadcast(offsets)

    numbered = _with_slice_positions(
        sharded, _find_oversized_slices(slice_sizes, num_tasks)
    ).join(offsets, "slice", "left")
    slot = col("start") + col("position")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output in slot order to a new directory, partitioned by ``shard``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_oversized_slices(slice_sizes: DataFrame, num_tasks: int) -> dict[int, int]:
    """Return the row counts of slices that exceed the average rows per task, ordered by slice.

    There are always fewer than ``num_tasks`` such slices.
    """
    total = slice_sizes.agg(F.sum("count")).first()[0] or 0
    return dict(
        sorted(
            slice_sizes.filter(
                col("count") > max(total / num_tasks, _SMALL_ROW_COUNT)
            ).collect()
        )
    )


def _with_slice_positions(
    sharded: DataFrame, oversized_slices: dict[int, int]
) -> DataFrame:
    """Add each row's ``position`` in its slice. Only oversized slices are sorted across tasks."""
    position = (
        row_number().over(Window.partitionBy("slice").orderBy("place", "doc_id")) - 1
    )
    if not oversized_slices:
        return sharded.withColumn("position", position)

    is_oversized = col("slice").isin(*oversized_slices)
    # The tie-breaker for duplicate rows depends on physical layout, so materialize it for stability.
    skewed = materialize(
        sharded.filter(is_oversized).withColumn("tie", monotonically_increasing_id())
    )
    numbered = number_rows(
        skewed,
        col("place"),
        then_by=col("doc_id"),
        spread_ties_by=col("tie"),
        row_count=sum(oversized_slices.values()),
    )
    offsets = number_array(list(accumulate(oversized_slices.values(), initial=0)))
    slice_position = (
        col("position") - offsets[count_below(list(oversized_slices), col("slice"))]
    )
    non_skewed = sharded.filter(~is_oversized).withColumn("position", position)
    return non_skewed.unionByName(
        numbered.rows.withColumn("position", slice_position).drop("tie")
    )
