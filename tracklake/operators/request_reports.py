"""Service and model monitoring reports built from the request log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from tracklake.operators.features import profile_features
from tracklake.operators.frames import skew_join
from tracklake.operators.requests import explain_failures, is_ok
from tracklake.sources.workspace import materialize


def count_failures(requests: DataFrame) -> DataFrame:
    """Count failures by endpoint, status and reason, with the lowest request ID as an example."""
    failure_groups = explain_failures(requests).groupBy("endpoint", "status", "reason")
    return failure_groups.agg(
        count("*").alias("request_count"), F.min("request_id").alias("first_request_id")
    )


def find_cold_start_requests(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return valid requests whose first liked track has no rating, with a ``reason``.

    The reason is ``no_user`` if the response is empty, or ``borrowed_user`` if it is based on
    unrelated tracks in the same user bucket.
    """
    rated_tracks = ratings.select(col("track_id").alias("first_liked")).distinct()
    unmatched = skew_join(
        requests.filter(is_ok()), rated_tracks, "first_liked", "left_anti"
    )
    # Safe to broadcast: at most one row per user bucket, and the bucket count is fixed.
    users = broadcast(
        ratings.select("user_id").distinct().withColumn("is_used", lit(True))
    )
    reason = when(col("is_used"), "borrowed_user").otherwise("no_user")
    return unmatched.join(users, "user_id", "left").select(
        "request_id", "first_liked", "user_id", reason.alias("reason")
    )


def measure_feature_skew(requests: DataFrame, training_tracks: DataFrame) -> DataFrame:
    """Compare request and training means per endpoint and feature.

    Missing request values count as 0.
    """
    valid = col("valid_count")
    missing = col("null_count")
    request_stats = profile_features(requests.filter(is_ok()), by=["endpoint"]).select(
        "endpoint",
        "feature",
        (valid + missing).alias("request_count"),
        missing.alias("absent_count"),
        (coalesce("mean", lit(0.0)) * valid / (valid + missing)).alias("request_mean"),
    )
    training_stats = profile_features(training_tracks).select(
        "feature",
        col("mean").alias("training_mean"),
        col("filled_stddev").alias("training_stddev"),
    )
    shift = try_divide(
        col("request_mean") - col("training_mean"), col("training_stddev")
    )
    # The broadcast table has one row per feature.
    return request_stats.join(broadcast(training_stats), "feature").select(
        *request_stats.columns, "training_mean", "training_stddev", shift.alias("shift")
    )


def rank_liked_tracks(
    requests: DataFrame, catalogue: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` tracks by request count, with their first catalogue entry if any."""
    track_id = col("track_id")
    # array_distinct preserves order, so position 0 is still the first liked track.
    likes = requests.select(
        posexplode(array_distinct("liked")).alias("place", "track_id")
    )
    sort_columns = [desc("request_count"), track_id]
    top_tracks = materialize(
        likes.filter(track_id.isNotNull())
        .groupBy(track_id)
        .agg(
            count("*").alias("request_count"),
            count_if(col("place") == 0).alias("first_count"),
        )
        .orderBy(*sort_columns)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*sort_columns)))
    )
    # Both broadcast tables have at most ``limit`` rows.
    entries = (
        catalogue.join(broadcast(top_tracks), "track_id", "left_semi")
        .groupBy(track_id)
        .agg(min_by(struct("track_name", "artist_name", "genre"), "id").alias("entry"))
    )
    return top_tracks.join(broadcast(entries), "track_id", "left").select(
        "rank",
        "track_id",
        "request_count",
        "first_count",
        col("entry").isNotNull().alias("in_catalogue"),
        "entry.*",
    )
