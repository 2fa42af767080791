"""Recommendations and evaluation reports based on listener and track factors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sqrt,
    try_divide,
)

from tracklake.functions.arrays import dot, mean_vector
from tracklake.functions.numbers import is_finite
from tracklake.operators.frames import skew_join
from tracklake.operators.interactions import filter_unknown_listeners
from tracklake.operators.top_k import RECOMMENDATION_COUNT, top_k
from tracklake.sources.workspace import materialize

# Minimum star rating for a track to count as liked.
MIN_LIKED_RATING = 4.0


def find_similar_tracks(
    requests: DataFrame, item_factors: DataFrame, k: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Return the ``k`` highest-scoring other tracks for each row's ``first_liked`` track.

    Query tracks are deduplicated, so each is searched once. Spark greatly underestimates the size
    of parsed requests and search results, so merge hints prevent them from being broadcast.
    """
    queries = item_factors.withColumnRenamed("track_id", "first_liked").join(
        requests.select("first_liked").distinct().hint("merge"),
        "first_liked",
        "left_semi",
    )
    rank_window = Window.partitionBy("first_liked").orderBy("rank")
    neighbours = (
        top_k(queries, item_factors, k + 1)
        .filter(col("track_id") != col("first_liked"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
    )
    return skew_join(requests, neighbours.hint("merge"), "first_liked")


def recommend_for_liked_lists(
    requests: DataFrame,
    item_factors: DataFrame,
    rank: int,
    k: int = RECOMMENDATION_COUNT,
) -> DataFrame:
    """Return the top ``k`` tracks per ``request_id`` for the mean vector of its ``liked`` tracks.

    Liked tracks are deduplicated and excluded from the recommendations. A request produces no rows
    if none of its liked tracks has a factor vector.
    """
    liked = requests.select(
        "request_id", explode(array_distinct("liked")).alias("track_id")
    )
    seeds = materialize(liked.hint("merge").join(item_factors, "track_id"))
    queries = seeds.groupBy("request_id").agg(
        mean_vector(col("features"), rank).alias("features")
    )
    return top_k(queries, item_factors, k, excluded=seeds)


def describe_cold_start_listeners(
    interactions: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Summarize rating activity and tracks usable for fold-in for each listener without factors."""
    per_track = (
        filter_unknown_listeners(interactions, user_factors)
        .distinct()
        .groupBy("user_id", "track_id")
        .agg(
            count("*").alias("ratings"),
            F.max("rated_at").alias("rated_at"),
            bool_or(is_finite(col("rating"))).alias("is_rated"),
        )
    )
    known_tracks = item_factors.select("track_id", lit(True).alias("is_known"))
    return (
        per_track.join(known_tracks, "track_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("ratings").alias("rating_count"),
            F.max("rated_at").alias("last_rated_at"),
            count_if(col("is_rated") & col("is_known")).alias("usable_tracks"),
        )
    )


def evaluate_per_listener(
    ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Compute each known listener's RMSE and the number of liked tracks in their top ten."""
    recommendations = top_k(user_factors, item_factors).select(
        "user_id", "track_id", "rank"
    )
    error = dot(col("user_features"), col("features")) - col("rating")
    is_liked = col("rating") >= MIN_LIKED_RATING
    # Join on user_id first: Spark would not split skewed keys in a join right before the groupBy.
    return (
        ratings.join(
            user_factors.withColumnRenamed("features", "user_features"), "user_id"
        )
        .join(item_factors, "track_id", "left")
        .select("user_id", "track_id", "rating", error.alias("error"))
        .join(recommendations, ["user_id", "track_id"], "left")
        .groupBy("user_id")
        .agg(
            count("error").alias("scored_count"),
            count_if(col("error").isNull()).alias("cold_count"),
            root_mean_square(col("error")).alias("rmse"),
            count_if(is_liked).alias("liked_count"),
            count_if(is_liked & col("rank").isNotNull()).alias("hit_count"),
        )
    )


def measure_exposure(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Compute top-ten frequency and rank statistics per track, including unrecommended tracks."""
    exposure = (
        top_k(user_factors, item_factors)
        .groupBy("track_id")
        .agg(
            count("*").alias("listener_count"),
            count_if(col("rank") == 1).alias("first_count"),
            avg("rank").alias("mean_rank"),
        )
    )
    num_listeners = user_factors.agg(count("*")).scalar()
    return (
        item_factors.select("track_id")
        .join(exposure, "track_id", "left")
        .fillna(0, ["listener_count", "first_count"])
        .withColumn("listener_share", try_divide(col("listener_count"), num_listeners))
    )


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for RMSE, ignoring null errors."""
    return sqrt(avg(error * error))
