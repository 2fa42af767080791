"""Global row numbering without shuffling all rows into a single partition."""

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, get, lit, pmod, when, xxhash64

from tracklake.functions.arrays import count_below, number_array

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a zero-based ``position``, and the total number of positions assigned."""

    rows: DataFrame
    total: int


def number_rows(
    rows: DataFrame,
    key: Column,
    *,
    then_by: Column | None = None,
    spread_ties_by: Column | None = None,
    width: Column | None = None,
    limit: int | None = None,
    row_count: int | None = None,
) -> NumberedRows:
    """Assign each row a zero-based global ``position`` in ``key`` order.

    Rows are range-partitioned into slices of similar size using a sample of the keys, which only
    affects load balancing. One pass computes the slice sizes; each slice is then sorted separately
    and offset by the total size of the preceding slices. A row's slice depends only on its values,
    so nothing is cached and task retries produce the same positions.

    Args:
        rows: Input rows. Scanned several times, so they must be deterministic.
        key: Non-null numeric sort key.
        then_by: Tie-breaker for rows with equal keys.
        spread_ties_by: Salt that differs between tied rows whose order does not matter. A skewed
            key is then distributed over multiple slices in proportion to its row count.
        width: Number of positions a row occupies, one by default. A zero-width row gets the
            position of the next row with a non-zero width.
        limit: Exclusive upper bound on positions. Slices beyond it are pruned before the shuffle.
        row_count: Size of ``rows``, if known, to avoid an extra count.
    """
    bounds = _sample_range_bounds(
        rows.select(key), rows.count() if row_count is None else row_count
    )
    width = lit(1) if width is None else width
    sliced = rows.withColumns({"_slice": count_below(bounds, key), "_width": width})
    if spread_ties_by is not None and len(set(bounds)) < len(bounds):
        sliced = sliced.withColumn(
            "_slice", _salted_slice_id(bounds, key, spread_ties_by)
        )

    sizes = dict(sliced.groupBy("_slice").sum("_width").collect())
    offsets = list(
        accumulate((sizes.get(index, 0) for index in range(len(bounds) + 1)), initial=0)
    )
    if limit is not None:
        sliced = sliced.filter(col("_slice") < bisect_left(offsets, limit))

    sort_columns = [
        column for column in (key, then_by, spread_ties_by) if column is not None
    ]
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_in_slice = F.sum("_width").over(running_window) - col("_width")
    position = number_array(offsets)[col("_slice")] + offset_in_slice
    numbered = sliced.withColumn("position", position).drop("_slice", "_width")
    if limit is None:
        return NumberedRows(numbered, offsets[-1])
    return NumberedRows(
        numbered.filter(col("position") < limit), min(offsets[-1], limit)
    )


def with_batch_numbers(numbered: DataFrame, batch_size: int) -> DataFrame:
    """Add one-based ``batch_no`` and ``row_no`` columns derived from ``position``."""
    position = col("position")
    return numbered.withColumns(
        {
            "batch_no": call_function("div", position, lit(batch_size)) + 1,
            "row_no": position % batch_size + 1,
        }
    )


def split_evenly(numbered: NumberedRows, max_batches: int) -> DataFrame:
    """Split numbered rows into at most ``max_batches`` equal batches; the last may be smaller."""
    batch_size = max(1, -(-numbered.total // max_batches))
    return with_batch_numbers(numbered.rows, batch_size).drop("position")


def file_row_position() -> Column:
    """Hash a row's Parquet file path and row index to distinguish otherwise identical rows."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def _sample_range_bounds(keys: DataFrame, row_count: int) -> list[float]:
    """Estimate ascending range bounds that split the keys evenly.

    The target sample size depends only on the number of slices, not on ``row_count``.
    """
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = num_partitions * _SLICES_PER_PARTITION
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
    sample = sorted(row[0] for row in keys.sample(fraction, seed=0).collect())
    num_slices = min(num_slices, len(sample))
    return [sample[index * len(sample) // num_slices] for index in range(1, num_slices)]


def _salted_slice_id(bounds: list[float], key: Column, salt: Column) -> Column:
    """Distribute keys equal to one or more range bounds over the adjacent slices by ``salt``."""
    bound_counts = Counter(bounds)
    base_id = col("_slice")
    num_slices = get(
        number_array([bound_counts[bound] + 1 for bound in bounds]), base_id
    )
    salted_id = base_id + pmod(F.hash(salt), num_slices).cast("int")
    return when(get(number_array(bounds), base_id) == key, salted_id).otherwise(base_id)
