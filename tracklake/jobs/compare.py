"""Compare the predictions of the serving release with those of a candidate release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from tracklake.models.release import CLASSIFIER, CLUSTERER, RECOMMENDER, Release
from tracklake.operators import requests as api
from tracklake.operators.frames import union_by_name
from tracklake.operators.top_k import top_k
from tracklake.schema import FEATURES

OUTCOMES = ("same", "reordered", "changed", "gained", "lost")


def count_changes(
    serving: Release, candidate: Release, requests: DataFrame
) -> DataFrame:
    """Return one row per ``model`` with its ``question_count`` and a count for each of ``OUTCOMES``.

    Recommenders are compared on the top ten items of every user in either release; a user present
    in only one counts as gained or lost. The other two models are compared on the valid requests
    to their endpoints among the distinct ``requests``. Cluster ids are compared without remapping,
    since they are exposed to clients.
    """
    before, after = col("before"), col("after")
    recommendations = _top_recommendations(serving, "before").join(
        _top_recommendations(candidate, "after"), "user", "full"
    )
    genres = _parse_valid_features(requests, api.PREDICT_GENRE)
    clusters = _parse_valid_features(requests, api.CLUSTER_SONG)
    for output_col, release in (("before", serving), ("after", candidate)):
        predictions = release.classifier.predict(genres, FEATURES)
        genres = predictions.select(
            *genres.columns, col("predicted_genre").alias(output_col)
        )
        assignments = release.clusterer.assign(clusters, FEATURES)
        clusters = assignments.select(
            *clusters.columns, col("cluster_id").alias(output_col)
        )

    unchanged = when(before == after, "same")
    recommendation_outcome = (
        unchanged.when(sort_array(before) == sort_array(after), "reordered")
        .when(before.isNull(), "gained")
        .when(after.isNull(), "lost")
    )
    return union_by_name(
        [
            _count_outcomes(
                RECOMMENDER,
                recommendations,
                recommendation_outcome.otherwise("changed"),
            ),
            _count_outcomes(CLASSIFIER, genres, unchanged.otherwise("changed")),
            _count_outcomes(CLUSTERER, clusters, unchanged.otherwise("changed")),
        ]
    )


def _top_recommendations(release: Release, output_col: str) -> DataFrame:
    ranked = top_k(release.recommender.users, release.recommender.items)
    items_by_rank = sort_array(collect_list(struct("rank", "item")))["item"]
    return (
        ranked.toDF("user", "rank", "item", "score")
        .groupBy("user")
        .agg(items_by_rank.alias(output_col))
    )


def _parse_valid_features(requests: DataFrame, endpoint: str) -> DataFrame:
    parsed = api.parse_features(requests.filter(col("endpoint") == endpoint))
    return parsed.filter(api.is_ok()).select(*FEATURES).fillna(api.ZERO_FILLS)


def _count_outcomes(model: str, predictions: DataFrame, outcome: Column) -> DataFrame:
    counts = (
        count_if(col("outcome") == name).alias(f"{name}_count") for name in OUTCOMES
    )
    outcomes = predictions.select(outcome.alias("outcome"))
    return outcomes.agg(
        lit(model).alias("model"), count("*").alias("question_count"), *counts
    )
