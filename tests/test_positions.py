"""Tests for global row numbering across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.helpers import INF, settings
from tracklake.functions.arrays import count_below
from tracklake.operators.frames import create_small_dataframe
from tracklake.operators.positions import number_rows, split_evenly


@pytest.mark.parametrize(
    "cuts",
    [[], [3], [1, 3, 3, 3, 7], list(range(8)), [2, 2**40], [-INF, 0.5, 3.0, INF]],
)
def test_count_below_matches_linear_scan(spark, cuts):
    counts = spark.range(9).select(count_below(cuts, col("id"))).collect()
    assert counts == [
        (sum(boundary < value for boundary in cuts),) for value in range(9)
    ]


def test_number_rows_orders_keys_beyond_double_precision(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([-(2**63), 0, 2**62]) + rng.randrange(300), f"n{i}")
        for i in range(2000)
    ]
    df = create_small_dataframe(spark, rows, "key bigint, name string").repartition(5)
    numbered = number_rows(df, col("key"), then_by=col("name"))
    assert numbered.total == len(rows)
    assert numbered.rows.sort("position").collect() == [
        (*row, position) for position, row in enumerate(sorted(rows))
    ]


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_key = when(col("id") % 4 > 0, 20_000).otherwise(col("id"))
    df = spark.range(40_000).withColumn("key", skewed_key)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows(df, col("key"), spread_ties_by=col("id")).rows
        numbered_pdf = numbered_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(numbered_pdf.position) == list(range(40_000))
    assert numbered_pdf.sort_values("position").key.is_monotonic_increasing
    assert numbered_pdf.task.value_counts().max() < 14_000


def test_driver_collect_size_depends_on_partition_count_not_row_count(
    spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    collected_counts = {}
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        rows = original_collect(df)
        collected_counts[row_count] = collected_counts.get(row_count, 0) + len(rows)
        assert (
            "SinglePartition" not in df._jdf.queryExecution().executedPlan().toString()
        )
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        for row_count in (1_000_000, 4_000_000):
            assert number_rows(spark.range(row_count), col("id")).total == row_count
    assert collected_counts[4_000_000] == pytest.approx(
        collected_counts[1_000_000], rel=0.01
    )
    assert collected_counts[4_000_000] < 100 * 8000


def test_zero_width_rows_do_not_count_towards_limit(spark):
    numbered = number_rows(spark.range(1000), col("id"), width=col("id") % 2, limit=3)
    assert numbered.total == 3
    assert sorted(numbered.rows.collect()) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 2),
    ]


@pytest.mark.parametrize(
    ("rows", "sizes"), [(0, []), (1, [1]), (4, [2, 2]), (9, [3, 3, 3]), (25, [9, 9, 7])]
)
def test_split_evenly_produces_expected_batch_sizes(spark, rows, sizes):
    batches_df = split_evenly(number_rows(spark.range(rows), col("id")), 3)
    batch_counts = (
        batches_df.groupBy("batch_no").agg(count("*"), F.max("row_no")).collect()
    )
    assert sorted(batch_counts) == [
        (batch_no, size, size) for batch_no, size in enumerate(sizes, start=1)
    ]
