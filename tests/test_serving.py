"""Tests for serving requests in batch and streaming modes, across restarts and releases."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import append, assert_same_rows, connect_duckdb
from tracklake.models.recommender import Recommender
from tracklake.models.release import Release
from tracklake.operators import requests as api
from tracklake.operators.frames import create_small_dataframe
from tracklake.plans import serving
from tracklake.plans.shared_sql import (
    IMPUTED_TRACKS,
    RATED_TRACKS,
    REQUESTS,
    format_each,
    build_records_cte,
    item_key,
    try_cast_double,
)

ABC_USER = 1322437556 % 100_000
RESPONSE_COLUMNS = ("request_id", "endpoint", "status", "response")
STATUSES = f"""
    WITH {REQUESTS}
    SELECT request_id, r.endpoint, coalesce(f.status, l.status, 404)
    FROM requests r LEFT JOIN feature_requests f USING (request_id)
        LEFT JOIN liked_requests l USING (request_id)
"""


def query_duckdb(data_dir, statement):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(statement).fetchall()


@pytest.fixture
def handmade(spark):
    """Build a release whose only user ranks item 2 (two tracks) above item 1 (null track ID)."""
    catalogue_rows = [
        (2, "b", "B", None, "pop"),
        (2, "a", 'A "1"', "X", "pop"),
        (1, None, "C", "Y", None),
    ]
    details_schema = (
        "track_id string, track_name string, artist_name string, genre string"
    )
    recommender = Recommender(
        create_small_dataframe(
            spark, [(ABC_USER, [1.0])], "user_id int, features array<float>"
        ),
        create_small_dataframe(
            spark, [(1, [1.0]), (2, [3.0])], "item_id_int int, features array<float>"
        ),
    )
    catalogue_df = create_small_dataframe(
        spark, catalogue_rows * 2, f"item_id_int int, {details_schema}"
    )
    return Release(1, recommender, catalogue=catalogue_df)


def test_recommendations_match_top_items_of_trained_model(spark, data_dir, release):
    responses = serving.serve_recommendations(spark, data_dir).collect()
    expected_sql = f"""
        WITH {REQUESTS}, {RATED_TRACKS}
        SELECT request_id, status, user_id, 10 * (user_id IN (SELECT user_id FROM rated))::INT
        FROM liked_requests
    """
    assert_same_rows(
        (row[:4] for row in responses), query_duckdb(data_dir, expected_sql)
    )

    user_factors = dict(release.recommender.users.collect())
    items_pdf = release.recommender.items.toPandas()
    item_factors = np.float64(np.stack(items_pdf.features))
    catalogue_pdf = release.catalogue.dropna(subset="track_id").toPandas()
    for row in filter(lambda row: row.item_count, responses):
        assert row.scores == pytest.approx(
            sorted(item_factors @ user_factors[row.user_id])[:-11:-1], abs=1e-4
        )
        assert row.track_ids == sorted(
            set(catalogue_pdf.track_id[catalogue_pdf.item_id_int.isin(row.item_ids)])
        )


def test_genre_predictions_beat_majority_baseline_on_training_tracks(spark, data_dir):
    responses = serving.serve_genre_predictions(spark, data_dir).collect()
    expected_statuses = [
        row[::2]
        for row in query_duckdb(data_dir, STATUSES)
        if row[1] == api.PREDICT_GENRE
    ]
    assert_same_rows((row[:2] for row in responses), expected_statuses)
    assert all(
        (row.predicted_genre is None) == (row.status == 500) for row in responses
    )

    labels_sql = f"""
        WITH {REQUESTS}, {IMPUTED_TRACKS}
        SELECT request_id, genre, genre = (SELECT mode(genre) FROM filled)
        FROM feature_requests JOIN filled USING ({format_each("{f}")})
        WHERE endpoint = '/predict-genre' AND genre IS NOT NULL
    """
    predictions = {row.request_id: row.predicted_genre for row in responses}
    hits = [
        (predictions[request_id] == genre, is_majority)
        for request_id, genre, is_majority in query_duckdb(data_dir, labels_sql)
    ]
    accuracy, baseline_accuracy = np.mean(hits, axis=0)
    assert accuracy >= 2 * baseline_accuracy


def test_end_to_end_pipeline_serves_responses_from_exports(spark, data_dir):
    responses = serving.run_exports_to_responses(spark, data_dir).collect()
    assert_same_rows((row[:3] for row in responses), query_duckdb(data_dir, STATUSES))
    item_counts_sql = f"""
        WITH {REQUESTS}, {build_records_cte("export_files")}, rated AS (
            SELECT {item_key("nullif(fields[4], '')")} % 100000 FROM records
            WHERE record_no > 1 AND len(fields) = 20 AND isfinite({try_cast_double("fields[5]")})
        )
        SELECT request_id, 10 * (user_id IN (FROM rated))::INT
        FROM liked_requests WHERE status = 200
    """
    item_counts = {
        row.request_id: row.item_count
        for row in responses
        if row.item_count is not None
    }
    assert item_counts == dict(query_duckdb(data_dir, item_counts_sql))
    for row in responses:
        endpoint = row.endpoint if row.status == 200 else None
        assert (row.predicted_genre is not None) == (endpoint == api.PREDICT_GENRE)
        assert (row.cluster_id in (0, 1)) == (endpoint == api.CLUSTER_SONG)
