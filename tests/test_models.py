"""Tests for fit quality and save/load round trips of the recommender, classifier and clusterer."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows, connect_duckdb, make_track, create_tracks_df
from tracklake.models import recommender
from tracklake.models.classifier import GenreClassifier, fit_classifier
from tracklake.models.clusterer import (
    Clusterer,
    describe_cluster,
    fit_clusterer,
    refine_centres,
)
from tracklake.models.release import (
    CATALOGUE,
    RECOMMENDER,
    TRACK_LISTS,
    save_model,
)
from tracklake.operators.catalogue import prepare_tracks
from tracklake.operators.cleaning import filter_training_rows
from tracklake.operators.frames import create_small_dataframe
from tracklake.operators.interactions import with_keys
from tracklake.operators.labels import UNKNOWN_GENRE
from tracklake.operators.track_reports import evaluate_genre_predictions
from tracklake.plans.shared_sql import IMPUTED_TRACKS, item_key
from tracklake.schema import FEATURES
from tracklake.sources.workspace import materialize


@pytest.fixture(scope="module")
def filled(data_dir):
    query = (
        f"WITH {IMPUTED_TRACKS} SELECT *, {item_key('track_id')} AS item FROM filled"
    )
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df()


@pytest.fixture(scope="module")
def scaled(filled):
    vectors = np.stack(filled.vector)
    return vectors / vectors.std(axis=0, ddof=1)


def squared_distances(points, centres):
    return ((points[:, None, :] - np.asarray(centres)[None]) ** 2).sum(axis=2)


def best_kmeans_cost(points, k):
    """Return the lowest k-means cost across several random initializations."""
    rng, costs = np.random.default_rng(k), []
    for _ in range(5):
        centres = rng.choice(points, k, replace=False)
        for _ in range(30):
            assignments = squared_distances(points, centres).argmin(axis=1)
            centres = [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def majority_class_share(genres):
    return genres.value_counts(normalize=True).iloc[0]


def accuracy(predictions):
    labelled = predictions.dropna(subset="genre")
    return (labelled.genre == labelled.predicted_genre).mean()


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_rating_aggregation_preserves_weight_of_duplicates(spark, monkeypatch):
    """At convergence, the factors satisfy the normal equations for the unaggregated ratings."""
    monkeypatch.setattr(recommender, "ITERATIONS", 80)
    ids_df = with_keys(
        spark.range(900_000).select(col("id").cast("string").alias("track_id"))
    )
    frequent_id, rare_id = (row.track_id for row in ids_df.where("user_id = 7").take(2))
    rows = [make_track(1, track_id=frequent_id, popularity="10")] * 30
    training_df = filter_training_rows(
        create_tracks_df(
            spark, [*rows, make_track(2, track_id=rare_id, popularity="90")]
        )
    )

    ratings_df = materialize(recommender.aggregate_item_ratings(training_df))
    items_pdf = recommender.fit_on_popularity(ratings_df).predict(ratings_df).toPandas()
    user_factors = np.array(items_pdf.user_features[0])
    item_factors = np.stack(items_pdf.item_features)
    errors = (items_pdf.prediction - items_pdf.rating).to_numpy()
    counts = items_pdf.rating_count.to_numpy()
    assert np.allclose(
        (counts * errors) @ item_factors + 0.1 * counts.sum() * user_factors,
        0,
        atol=1e-3,
    )
    assert np.allclose(
        np.outer(errors, user_factors) + 0.1 * item_factors, 0, atol=1e-3
    )


def test_salting_hot_users_and_tracks_preserves_fit_quality(spark, monkeypatch):
    rng = np.random.default_rng(4)
    true_user_factors, true_item_factors = rng.uniform(0.3, 1.5, (2, 900, 2))
    pairs = {(0, track) for track in range(900)} | {(user, 0) for user in range(900)}
    pairs |= set(map(tuple, rng.integers(0, 900, (6000, 2)).tolist()))
    rows = [
        (user, f"t{track}", true_user_factors[user] @ true_item_factors[track])
        for user, track in pairs
    ]
    ratings_df = create_small_dataframe(
        spark, rows, "user_id bigint, track_id string, rating double"
    )
    original_factorize = recommender._factorize
    factorize_inputs = []

    def spy_factorize(indexed_df, count):
        factorize_inputs.append(indexed_df.toDF("user", "item", "rating").toPandas())
        return original_factorize(indexed_df, count)

    def compute_hot_key_rmse(ratings_per_id):
        model = recommender.fit_on_ratings(ratings_df, ratings_per_id=ratings_per_id)
        predictions_pdf = model.predict(ratings_df).toPandas()
        for _, user_pdf in predictions_pdf.groupby("user_id"):
            user_factors = np.stack(user_pdf.user_features)[0]
            errors = (user_pdf.prediction - user_pdf.rating).to_numpy()
            gradient = (
                errors @ np.stack(user_pdf.item_features) / len(user_pdf)
                + 0.1 * user_factors
            )
            assert np.minimum(user_factors, gradient) == pytest.approx(
                np.zeros(10), abs=1e-5
            )
        hot_key_pdf = predictions_pdf[
            (predictions_pdf.user_id == 0) | (predictions_pdf.track_id == "t0")
        ]
        assert len(hot_key_pdf) == 1799
        return rms(hot_key_pdf.prediction - hot_key_pdf.rating)

    monkeypatch.setattr(recommender, "_factorize", spy_factorize)
    assert compute_hot_key_rmse(200) < 1.1 * compute_hot_key_rmse(10**6)
    assert len(factorize_inputs[0]) == len(rows)
    assert (
        max(
            factorize_inputs[0][column].value_counts().max()
            for column in ("user", "item")
        )
        < 230
    )


def test_evaluate_genre_predictions_reports_per_class_metrics(spark):
    predictions = [
        ("a", "a"),
        ("a", "c"),
        ("a", "b"),
        ("d", "c"),
        ("d", "c"),
        ("d", "a"),
    ]
    metrics_df = evaluate_genre_predictions(
        create_small_dataframe(spark, [["a"], ["b"], ["c"], ["c"]], "genre string"),
        create_small_dataframe(
            spark, predictions, "genre string, predicted_genre string"
        ),
    )
    assert sorted(metrics_df.collect()) == [
        ("a", 1, 3, 2, 1, 0.5, 1 / 3, "b"),
        ("b", 1, 0, 1, 0, 0.0, None, None),
        ("c", 2, 0, 3, 0, 0.0, None, None),
        ("d", 0, 3, 0, 0, None, 0.0, "c"),
    ]


def test_null_genres_form_a_class_and_predictive_feature_dominates_importances(
    spark, tmp_path
):
    genres = [None, "", "jazz"]
    rows = [make_track(i, genre=genres[i % 3], tempo=float(i % 3)) for i in range(90)]
    training_df, _ = prepare_tracks(create_tracks_df(spark, rows))
    model = fit_classifier(training_df)
    loaded_model = GenreClassifier.read(spark, save_model(spark, model, str(tmp_path)))
    predictions = loaded_model.predict(training_df).collect()
    assert_same_rows(predictions, model.predict(training_df).collect())
    assert [row.predicted_genre for row in predictions] == [
        UNKNOWN_GENRE,
        "",
        "jazz",
    ] * 30
    assert loaded_model.importances()["tempo"] == pytest.approx(1)


@pytest.mark.parametrize("copied", [3, 4, 5])
def test_clustering_is_near_optimal_when_a_third_of_rows_are_duplicates(
    spark, filled, copied
):
    vectors = [*filled.vector, *[filled.vector[copied]] * (len(filled) // 2)]
    rows = [
        make_track(0, **dict(zip(FEATURES, vector, strict=True))) for vector in vectors
    ]
    training_df, scale = prepare_tracks(create_tracks_df(spark, rows))
    points = np.stack(vectors) / scale.deviations
    centres = list(fit_clusterer(training_df, scale).centres.values())
    assert squared_distances(points, centres).min(
        axis=1
    ).sum() <= 1.001 * best_kmeans_cost(points, 2)


def test_rare_group_forms_separate_cluster(spark):
    feature_value = (col("id") % 40_000 == 0).cast("double")
    tracks_df = spark.range(400_000).withColumns(dict.fromkeys(FEATURES, feature_value))
    training_df, scale = prepare_tracks(tracks_df.withColumn("popularity", lit("50")))
    cluster_sizes_df = (
        fit_clusterer(training_df, scale)
        .assign(training_df)
        .groupBy("cluster_id")
        .count()
    )
    assert sorted(cluster_sizes_df.collect()) == [(0, 10), (1, 399_990)]


def test_ties_resolve_to_lowest_cluster_id_and_empty_cluster_keeps_centre(
    spark, tmp_path
):
    initial_model = Clusterer({7: [0.0] * 9, 1: [1.0] * 9}, [1.0] * 9)
    assert (
        Clusterer.read(spark, save_model(spark, initial_model, str(tmp_path)))
        == initial_model
    )
    training_df, scale = prepare_tracks(
        create_tracks_df(spark, [make_track(1), make_track(2)])
    )
    _, clusters_df = refine_centres(training_df, scale, initial_model)
    described_df = clusters_df.withColumn(
        "description", describe_cluster(col("cluster_id"))
    )
    assert sorted(described_df.collect()) == [
        (
            1,
            [0.5] * 9,
            2,
            0.0,
            "Cluster 1: Potentially calmer, acoustic or instrumental",
        ),
        (7, [0.0] * 9, 0, 0.0, "Unknown_Cluster_ID"),
    ]
