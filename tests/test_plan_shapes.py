"""Tests for physical plan properties that do not affect results but matter at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.helpers import settings
from tracklake.models.clusterer import Clusterer
from tracklake.models.training import repartition_for_training
from tracklake.operators.catalogue import lookup_catalogue_details, prepare_tracks
from tracklake.operators.frames import (
    HOT_KEY_ROWS,
    repartition_small_scan,
    split_hot_keys,
)
from tracklake.operators.interactions import (
    get_latest_ratings,
    filter_unknown_listeners,
)
from tracklake.plans import intake, preparation, recommendations, requests
from tracklake.schema import DETAIL_COLUMNS
from tracklake.session import get_parallelism
from tracklake.sources.tables import read_table

# The JVM interprets methods above this size instead of JIT-compiling them, which is much slower.
HUGE_METHOD_LIMIT = 8000

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def executed_plan(capsys):
    def execute_and_explain(df, mode="formatted"):
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out

    return execute_and_explain


def create_skewed_df(spark, row_count=40_000):
    """Create a DataFrame in which every other row has key 0."""
    return spark.range(row_count, numPartitions=8).withColumn(
        "key", col("id") % 2 * col("id")
    )


def test_catalogue_lookup_uses_skew_join_before_aggregation(spark, executed_plan):
    detail_cols = dict.fromkeys(DETAIL_COLUMNS, col("id")) | {"track_id": col("key")}
    ranked_df = spark.range(100).withColumnRenamed("id", "track_id")
    with settings(spark, LARGE_INPUT_CONF):
        listings_df = lookup_catalogue_details(
            ranked_df, create_skewed_df(spark).withColumns(detail_cols), "track_id"
        )
        assert "skew=true" in executed_plan(listings_df)


def test_listener_filter_uses_skew_join_before_aggregation(spark, executed_plan):
    other_cols = dict.fromkeys(
        ("rating_id", "track_id", "rating", "rated_at"), col("id")
    )
    ratings_df = create_skewed_df(spark).withColumns(
        {"user_id": col("key"), **other_cols}
    )
    known_users_df = spark.range(1, 100).withColumnRenamed("id", "user_id")
    with settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in executed_plan(
            get_latest_ratings(filter_unknown_listeners(ratings_df, known_users_df))
        )


def get_shuffle_keys(plan):
    """Return the key columns of each executed hash shuffle in a simple-mode explain plan."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)\)", plan.split("Initial Plan")[0]
    )
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_ratings_without_hot_keys_are_shuffled_once(spark, data_dir, executed_plan):
    plan = executed_plan(
        recommendations.latest_listener_ratings(spark, data_dir), "simple"
    )
    assert get_shuffle_keys(plan) == [["user_id", "track_id"]]


def create_skewed_ratings_df(spark, rating_id):
    """Create ratings in which every other row belongs to listener 0 and track 0."""
    key_cols = dict.fromkeys(("user_id", "track_id"), col("key"))
    other_cols = dict.fromkeys(("rating_id", "rating", "rated_at"), rating_id)
    return (
        create_skewed_df(spark, 4 * HOT_KEY_ROWS)
        .withColumns(key_cols | other_cols)
        .drop("id", "key")
    )


def test_hot_key_ratings_are_repartitioned_across_all_tasks(spark, executed_plan):
    latest_df = get_latest_ratings(
        create_skewed_ratings_df(spark, col("id") + 1), with_count=True
    )
    repartition_pattern = rf"hashpartitioning\(rating_id#\w+, {get_parallelism(spark)}\), REPARTITION_BY_NUM"
    assert re.search(repartition_pattern, executed_plan(latest_df, "simple"))
    hot_rows = (
        latest_df.filter("user_id = 0").select("rating_id", "rating_count").collect()
    )
    assert hot_rows == [(4 * HOT_KEY_ROWS - 1, 2 * HOT_KEY_ROWS)]


def test_hot_key_ratings_are_deduplicated_before_repartitioning(spark, executed_plan):
    ratings_df = create_skewed_ratings_df(spark, col("key") + 1)
    latest_df = get_latest_ratings(ratings_df, with_count=True)
    *_, repartition_keys, dedup_keys = get_shuffle_keys(
        executed_plan(latest_df, "simple")
    )
    assert (set(dedup_keys), repartition_keys) == (
        set(ratings_df.columns),
        ["rating_id"],
    )
    assert latest_df.filter("user_id = 0").select(
        "rating_id", "rating_count"
    ).collect() == [(1, 1)]


@pytest.mark.parametrize("hot_key", [0, None])
def test_split_hot_keys_isolates_hot_key_without_losing_rows(spark, hot_key):
    df = create_skewed_df(spark, 4 * HOT_KEY_ROWS).replace(0, hot_key, "key")
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert hot_df.groupBy("key").count().collect() == [(hot_key, 2 * HOT_KEY_ROWS)]
    assert regular_df.agg(F.min("key"), count("*")).first() == (1, 2 * HOT_KEY_ROWS)


def test_only_small_scans_are_repartitioned(spark, executed_plan):
    large_scan_df = spark.range(
        100, numPartitions=3 * spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in executed_plan(repartition_small_scan(large_scan_df))
    assert "Exchange" in executed_plan(
        repartition_small_scan(large_scan_df.coalesce(1))
    )


def test_training_partitions_are_balanced_and_independent_of_input_partitioning(spark):
    def get_partition_assignments(num_partitions):
        df = spark.range(4000, numPartitions=num_partitions).selectExpr(
            "id % 2 * id AS key"
        )
        return (
            repartition_for_training(df, 2 * 10**7)
            .select(spark_partition_id(), "key")
            .collect()
        )

    assignments = get_partition_assignments(1)
    assert assignments == get_partition_assignments(
        3 * spark.sparkContext.defaultParallelism
    )
    assert sorted(key for _, key in assignments) == sorted(
        i % 2 * i for i in range(4000)
    )
    assert max(Counter(partition_id for partition_id, _ in assignments).values()) < 500


def test_search_on_small_query_table_uses_all_cores(spark, data_dir):
    result_df = recommendations.top_unrated_tracks(spark, data_dir)
    assert result_df.select(spark_partition_id()).distinct().count() == get_parallelism(
        spark
    )


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, executed_plan
):
    offsets_plan = executed_plan(intake.topic_offset_audit(spark, tiny_dir))
    assert "ReadSchema: struct<topic_partition:int,topic_offset:bigint>" in offsets_plan
    liked_plan = executed_plan(requests.parse_liked_requests(spark, tiny_dir))
    assert "EqualTo(endpoint,/recommend)" in liked_plan


def eight_clusters(spark, data_dir):
    imputed_df, scale = prepare_tracks(read_table(spark, data_dir, "tracks"))
    centroids = {
        cluster_id: [cluster_id + i / 10 for i in range(9)] for cluster_id in range(8)
    }
    return (
        Clusterer(centroids, scale.deviations)
        .assign(imputed_df)
        .groupBy("cluster_id")
        .count()
    )


@pytest.mark.parametrize(
    "plan",
    [
        intake.load_batch_files,
        intake.decode_track_messages,
        preparation.feature_profile,
        requests.parse_feature_requests,
        requests.failed_request_reasons,
        requests.fill_requests_with_means,
        eight_clusters,
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(
    spark, tiny_dir, executed_plan, plan
):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", executed_plan(plan(spark, tiny_dir), "codegen")
    )
    assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT
