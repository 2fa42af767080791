"""Recommender training ratings, either derived from popularity or submitted by listeners."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    dense_rank,
    lit,
    rand,
    size,
    sort_array,
)

from tracklake.functions.keys import USER_BUCKETS, item_key, user_bucket
from tracklake.functions.numbers import is_finite
from tracklake.operators.frames import skew_join, get_latest_per_key, split_hot_keys
from tracklake.session import get_parallelism

log = logging.getLogger(__name__)

# A popularity of 0 to 100 maps to 0 to 5 stars, plus up to half a star of noise.
POPULARITY_PER_STAR = 20.0
JITTER = 0.5

_PAIR_KEYS = ("user_id", "track_id")
_TIME_ORDER_COLUMNS = ("rated_at", "rating_id")


def with_keys(df: DataFrame) -> DataFrame:
    """Add ``item_id_int`` and ``user_id``, both derived from ``track_id``."""
    key = item_key(col("track_id"))
    return df.withColumns({"item_id_int": key, "user_id": user_bucket(key)})


def filter_rated_rows(training_df: DataFrame) -> DataFrame:
    """Keep the training rows that produce a rating (finite popularity) and add their keys."""
    return with_keys(training_df.filter(is_finite(col("popularity_numeric"))))


def derive_ratings(
    training_df: DataFrame, jitter: float = JITTER, seed: int = 42
) -> DataFrame:
    """Return rated rows with ``base_rating`` from popularity and ``rating`` with added noise."""
    base_rating = col("popularity_numeric") / POPULARITY_PER_STAR
    noisy_rating = base_rating + rand(seed) * jitter
    return filter_rated_rows(training_df).withColumns(
        {"base_rating": base_rating, "rating": noisy_rating}
    )


def expected_rating() -> Column:
    """Return the expected value of a training row's ``rating``."""
    return (col("popularity_numeric") / POPULARITY_PER_STAR + JITTER / 2).alias(
        "rating"
    )


def log_ratings_summary(ratings: DataFrame, count: int) -> None:
    """Log the rating count and a five-row preview."""
    preview = ratings.select("user_id", "item_id_int", "rating").take(5)
    log.info(
        "%d ratings; (user, item, rating) begin %s",
        count,
        [tuple(row) for row in preview],
    )


def find_key_collisions(df: DataFrame) -> DataFrame:
    """Return the item keys with hash collisions, along with the colliding track ids."""
    track_ids = collect_set("track_id")
    return (
        df.filter(col("track_id").isNotNull())
        .groupBy(item_key(col("track_id")).alias("item_id_int"))
        .agg(
            size(track_ids).cast("bigint").alias("track_count"),
            sort_array(track_ids).alias("track_ids"),
            F.count("*").alias("row_count"),
        )
        .filter(col("track_count") > 1)
    )


def summarize_bucket_sizes(rated_df: DataFrame) -> DataFrame:
    """Count user buckets and their ratings by distinct item count, including empty buckets."""
    item_counts = rated_df.groupBy("user_id", "item_id_int").count()
    all_users = rated_df.sparkSession.range(USER_BUCKETS).select(
        col("id").cast("int").alias("user_id"), lit(0).alias("count")
    )
    return (
        item_counts.unionByName(all_users, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.count("item_id_int").alias("item_count"), F.sum("count").alias("ratings")
        )
        .groupBy("item_count")
        .agg(F.count("*").alias("user_count"), F.sum("ratings").alias("rating_count"))
    )


def get_latest_ratings(rating_log: DataFrame, *, with_count: bool = False) -> DataFrame:
    """Return the latest finite rating for each listener-track pair in the raw rating log.

    ``with_count`` adds ``rating_count``, the pair's number of distinct finite ratings. The log is
    still shuffled once, but is scanned first to detect hot pairs, and again if there are any.
    """
    finite_df = rating_log.filter(is_finite(col("rating")))
    if not with_count:
        return get_latest_per_key(finite_df, _PAIR_KEYS, _TIME_ORDER_COLUMNS)
    regular_df, hot_df = split_hot_keys(finite_df, _PAIR_KEYS)
    latest_df = _get_latest_with_count(regular_df, _PAIR_KEYS).unionByName(
        _get_latest_for_hot_pairs(hot_df)
    )
    # Ratings of -0.0 and 0.0 compare equal; adding zero normalises both to 0.0.
    return latest_df.withColumn("rating", col("rating") + 0)


def _get_latest_with_count(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest rating and ``rating_count`` using one shuffle and one sort.

    Duplicates share a dense rank, so a key's maximum rank is its distinct row count.
    """
    window = Window.partitionBy(*keys).orderBy(*ratings.drop(*keys).columns)
    ranked_df = ratings.withColumn(
        "rating_count", dense_rank().over(window).cast("bigint")
    )
    return get_latest_per_key(
        ranked_df, keys, _TIME_ORDER_COLUMNS, rating_count=F.max("rating_count")
    )


def _get_latest_for_hot_pairs(ratings: DataFrame) -> DataFrame:
    """Return the latest rating and count for hot pairs, pre-aggregating by ``rating_id``.

    Heavily duplicated rows are deduplicated first, since they share an id and thus a partition.
    The partition count is explicit because these rows compress so well that Spark would otherwise
    coalesce them into oversized partitions.
    """
    regular_df, duplicated_df = split_hot_keys(ratings, ["rating_id"])
    reduced_df = regular_df.unionByName(duplicated_df.distinct())
    partitioned_df = reduced_df.repartition(
        get_parallelism(ratings.sparkSession), "rating_id"
    )
    latest_per_id = _get_latest_with_count(partitioned_df, [*_PAIR_KEYS, "rating_id"])
    return get_latest_per_key(
        latest_per_id,
        _PAIR_KEYS,
        _TIME_ORDER_COLUMNS,
        rating_count=F.sum("rating_count"),
    )


def hold_out_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`get_latest_ratings` output into earlier ratings and each listener's latest."""
    holdout_df = get_latest_per_key(ratings, ["user_id"], _TIME_ORDER_COLUMNS)
    return (
        ratings.join(holdout_df.select("rating_id"), "rating_id", "left_anti"),
        holdout_df,
    )


def filter_unknown_listeners(df: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Return the rows whose ``user_id`` is not in ``user_factors``."""
    return skew_join(df, user_factors.select("user_id"), "user_id", "left_anti")
