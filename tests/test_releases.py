"""Tests for tuning, exporting and comparing model releases."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    create_requests_df,
    make_track,
    create_tracks_df,
)
from tracklake.cli import main
from tracklake.errors import MissingInputError
from tracklake.jobs.adopt import import_models
from tracklake.jobs.compare import count_changes
from tracklake.jobs.score import label_tracks
from tracklake.jobs.tune import tune_classifier
from tracklake.models.release import CATALOGUE, CLASSIFIER, MEANS, MODELS, load_release
from tracklake.plans.inputs import read_requests, stored_release
from tracklake.plans.shared_sql import IMPUTED_TRACKS, item_key
from tracklake.sources.commits import read_current_table
from tracklake.sources.tables import table_path


@pytest.fixture(scope="module")
def filled(tiny_dir):
    with connect_duckdb(tiny_dir) as conn:
        statement = f"WITH {IMPUTED_TRACKS} SELECT *, {item_key('track_id')} AS item FROM filled"
        return conn.sql(statement).df()


def test_cross_validation_has_no_leakage_and_breaks_ties_by_smaller_depth(
    spark, tmp_path
):
    rows = [
        make_track(i, genre=f"fold {i % 3}", tempo=float(i % 3)) for i in range(-15, 15)
    ]
    report = tune_classifier(
        create_tracks_df(spark, rows), str(tmp_path), [3, 2]
    ).collect()
    assert all(
        row.correct_count == 0 and row.chosen == (row.max_depth == 2) for row in report
    )
    saved = load_release(spark, str(tmp_path), [CLASSIFIER, MEANS])
    assert (saved.classifier.forest.getMaxDepth(), len(saved.classifier.genres)) == (
        2,
        3,
    )
    assert saved.means["tempo"] == 1


def test_exported_models_match_release_and_can_be_reimported(
    spark, model_folder, release, tmp_path
):
    assert main(["export", model_folder, str(tmp_path / "export")]) == 0
    artifact_paths = [
        str(tmp_path / "export" / "version=1" / name) for name in (*MODELS, CATALOGUE)
    ]
    users_df = release.recommender.users.filter("user_id % 50 = 0")
    als_top_items = dict(
        ALSModel.load(artifact_paths[0]).recommendForUserSubset(users_df, 10).collect()
    )
    for row in release.recommender.recommend(users_df).collect():
        assert row.score == pytest.approx(
            als_top_items[row.user_id][row.rank - 1].rating, abs=1e-4
        )

    import_models(spark, *artifact_paths, str(tmp_path / "again"))
    imported_release = load_release(spark, str(tmp_path / "again"))
    assert imported_release.clusterer == release.clusterer
    labelled_rows = (
        label_tracks(rel.catalogue, rel).collect()
        for rel in (imported_release, release)
    )
    assert_same_rows(*labelled_rows)


def test_swapping_releases_only_swaps_gained_and_lost_counts(spark, tiny_dir):
    old, new = (stored_release(spark, tiny_dir, name) for name in ("serving", "next"))
    forward_diff = count_changes(old, new, read_requests(spark, tiny_dir)).collect()
    reverse_diff = count_changes(new, old, read_requests(spark, tiny_dir)).collect()
    assert forward_diff == [
        (*row[:5], row.lost_count, row.gained_count) for row in reverse_diff
    ]
    no_requests_diff = count_changes(old, old, create_requests_df(spark, [])).collect()
    assert [row[1:] for row in no_requests_diff[1:]] == [(0,) * 6] * 2
    with pytest.raises(MissingInputError, match="'later' has no user factors"):
        stored_release(spark, tiny_dir, "later")


def test_comparing_release_with_itself_reports_no_changes(
    spark, model_folder, tiny_dir, tmp_path
):
    requests_path = table_path(tiny_dir, "api_requests")
    assert (
        main(
            [
                "compare",
                model_folder,
                model_folder,
                requests_path,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    counts = read_current_table(spark, str(tmp_path)).collect()
    assert len(counts) == 3 and all(
        row.question_count == row.same_count > 0 for row in counts
    )
