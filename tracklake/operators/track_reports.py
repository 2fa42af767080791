"""Summary statistics on the training data by batch file, genre and cluster."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tracklake.functions.numbers import nan_to_null
from tracklake.operators.features import profile_features
from tracklake.operators.frames import create_small_dataframe, union_by_name
from tracklake.operators.interactions import with_keys
from tracklake.schema import FEATURES, imputed_name
from tracklake.sources.workspace import materialize

_QUARTILE_ACCURACY = 1_000  # Rank error of 0.1%.
_SKETCH_BITS = 14  # Standard error of 0.8%, using at most 16 KiB per sketch.
_CLUSTER_PROFILE_FEATURES = (
    "energy",
    "danceability",
    "acousticness",
    "instrumentalness",
)


def count_per_file(df: DataFrame) -> DataFrame:
    """Count rows, distinct tracks and rows with a missing feature per ``file_name``."""
    is_incomplete = reduce(or_, (nan_to_null(col(name)).isNull() for name in FEATURES))
    return df.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        count_distinct("track_id").alias("track_count"),
        count_if(is_incomplete).alias("incomplete_count"),
    )


def measure_drift(df: DataFrame, by: str = "file_name") -> DataFrame:
    """Measure how far each group's feature means are from the overall ones, in standard deviations.

    Overall statistics are pooled from the group statistics, so the input is scanned only once.
    """
    group_stats = materialize(profile_features(df, by=[by]))
    count = col("valid_count")
    mean = col("mean")
    overall_mean = col("overall_mean")
    overall_means = group_stats.groupBy("feature").agg(
        try_divide(F.sum(count * mean), F.sum(count)).alias("overall_mean")
    )
    ss_within = (count - 1) * coalesce("stddev", lit(0.0)) ** 2
    ss_between = count * (mean - overall_mean) ** 2
    stddev = sqrt(try_divide(F.sum(ss_within + ss_between), F.sum(count) - 1))
    # Both broadcast tables have one row per feature.
    overall_stats = (
        group_stats.join(broadcast(overall_means), "feature")
        .groupBy("feature", "overall_mean")
        .agg(when(F.min("min_value") < F.max("max_value"), stddev).alias("deviation"))
    )
    return group_stats.join(broadcast(overall_stats), "feature").select(
        by,
        "feature",
        count,
        mean.alias("batch_mean"),
        overall_mean,
        try_divide(mean - overall_mean, col("deviation")).alias("shift"),
    )


def estimate_quartiles(df: DataFrame, by: str = "genre") -> DataFrame:
    """Estimate quartiles per group and feature, omitting those with no valid values."""

    def summarize_feature(name: str) -> Column:
        value = nan_to_null(col(name))
        return struct(
            lit(name).alias("feature"),
            F.count(value).alias("valid_count"),
            percentile_approx(value, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY).alias(
                "quartiles"
            ),
        )

    quartiles = {
        name: col("quartiles")[i] for i, name in enumerate(("p25", "p50", "p75"))
    }
    return (
        df.groupBy(by)
        .agg(array(*map(summarize_feature, FEATURES)).alias("features"))
        .select(by, inline("features"))
        .filter(col("valid_count") > 0)
        .withColumns(quartiles)
        .drop("quartiles")
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tracks, artists and user buckets, per genre and overall.

    The overall estimates merge the per-genre HyperLogLog sketches to avoid a second scan.
    """
    sources = {
        "track_count": "track_id",
        "artist_count": "artist_name",
        "user_count": "user_id",
    }

    def build_sketch(column: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
        )

    sketches = [build_sketch(column).alias(name) for name, column in sources.items()]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sources
    ]
    scope = when(grouping("genre") == 1, "all").otherwise("genre")
    per_genre = (
        with_keys(df).groupBy("genre").agg(F.count("*").alias("row_count"), *sketches)
    )
    # A rollup of empty input has no grand total row, so add a zero-count placeholder.
    placeholder = create_small_dataframe(df.sparkSession, [[0]], "row_count bigint")
    return (
        union_by_name([per_genre, placeholder])
        .rollup("genre")
        .agg(scope.alias("scope"), F.sum("row_count").alias("row_count"), *estimates)
        .filter("scope = 'all' OR row_count > 0")
        .select("scope", "genre", "row_count", *sources)
    )


def describe_genre_mix(clustered_tracks: DataFrame) -> DataFrame:
    """Compute track counts, shares and mean imputed audio features per cluster and genre."""
    means = {
        f"mean_{name}": avg(imputed_name(name)) for name in _CLUSTER_PROFILE_FEATURES
    }
    group_stats = clustered_tracks.groupBy("cluster_id", "genre").agg(
        F.count("*").alias("track_count"),
        *(mean.alias(name) for name, mean in means.items()),
    )

    def compute_share(key: str) -> Column:
        return col("track_count") / F.sum("track_count").over(Window.partitionBy(key))

    return group_stats.select(
        "cluster_id",
        "genre",
        "track_count",
        compute_share("cluster_id").alias("cluster_share"),
        compute_share("genre").alias("genre_share"),
        *means,
    )


def evaluate_genre_predictions(
    train_df: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute precision, recall and the top misclassification per genre on held-out predictions."""
    genre = col("genre")
    prediction = col("predicted_genre")
    count = col("count")
    confusion = materialize(predictions.groupBy(genre, prediction).count())
    train_counts = train_df.groupBy(genre).agg(F.count("*").alias("train_count"))
    predicted_counts = confusion.select(
        prediction.alias("genre"), count.alias("predicted_count")
    )
    actual_counts = confusion.select(
        genre,
        count.alias("test_count"),
        when(genre == prediction, count).alias("correct_count"),
        when(genre != prediction, struct(-count, prediction)).alias("mix_up"),
    )
    count_cols = ["train_count", "test_count", "predicted_count", "correct_count"]
    return (
        union_by_name([train_counts, actual_counts, predicted_counts])
        .groupBy(genre)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("mix_up").alias("mix_up"),
        )
        .fillna(0, count_cols)
        .select(
            genre,
            *count_cols,
            try_divide("correct_count", "predicted_count").alias("precision"),
            try_divide("correct_count", "test_count").alias("recall"),
            col("mix_up.predicted_genre").alias("confused_with"),
        )
    )
