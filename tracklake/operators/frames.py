"""DataFrame helpers that keep query plans efficient at scale."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, max_by, struct, xxhash64
from pyspark.sql.types import StructType

# Below this threshold a key is only a few megabytes, too small to cause a straggler task.
HOT_KEY_ROWS = 50_000
_MAX_HOT_KEYS = 10_000
_SAMPLE_FRACTION = 0.001


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter once per reference. The
    optimizer cannot do that with the output of a generator.
    """
    return df.select("*", explode(array(expr)).alias(name))


def _is_small_scan(df: DataFrame) -> bool:
    """Return whether ``df``, a scan with no shuffle, has at most two partitions per core.

    All of its data may be in one partition, since a row group or a CSV file is not split. It is
    also cheap to shuffle, since a task reads no more than ``spark.sql.files.maxPartitionBytes``.
    """
    return (
        df.rdd.getNumPartitions() <= 2 * df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_small_scan(df: DataFrame, *, even_files: bool = False) -> DataFrame:
    """Repartition a small scan before expensive per-row work. Large scans are not shuffled.

    Set ``even_files`` for evenly sized files, such as those written by the tasks of a scan. The
    shuffle is then also skipped if there is at least one file per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if even_files and len(df.inputFiles()) >= cores:
        return df
    return df.repartition(cores) if _is_small_scan(df) else df


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` in a way that lets Spark split skewed partitions.

    Adaptive query execution does not split a skewed partition if the join shares its shuffle with
    an upstream or downstream aggregation on the same key. A redundant second condition forces a
    separate shuffle. Spark still broadcasts ``lookup_df`` if its measured size is small enough.
    """
    left_key = col(key)
    right_key = col("_lookup_key")
    join_condition = (left_key == right_key) & (
        F.hash(left_key.cast("string")) == F.hash(right_key.cast("string"))
    )
    joined_df = df.join(
        lookup_df.withColumnRenamed(key, "_lookup_key"), join_condition, how
    )
    return joined_df.drop("_lookup_key")


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular keys and hot keys (roughly ``HOT_KEY_ROWS`` rows or more).

    Samples eagerly to find a bounded number of the most frequent keys. Regardless of the sample,
    all rows for a key, including a null key, end up in exactly one output. If no hot keys are
    found, Spark prunes all work on the second output from the plan.
    """
    key_hash = xxhash64(*keys)
    sample_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("key")).count()
    )
    hot_keys = sample_counts.filter(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    is_hot = key_hash.isin(
        [row.key for row in hot_keys.sort(desc("count")).take(_MAX_HOT_KEYS)]
    )
    return df.filter(~is_hot), df.filter(is_hot)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), plus per-key ``aggregates``.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *aggregates)]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys).agg(latest, *agg_exprs).select(*keys, "latest.*", *aggregates)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of model metrics) that can be read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], None], **metrics: Column
) -> dict[str, Any]:
    """Pass ``df`` to ``write`` and return the observed ``metrics`` without a second scan."""
    observation = Observation()
    write(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return observation.get
