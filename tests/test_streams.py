"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    append,
    assert_same_rows,
    connect_duckdb,
    create_messages_df,
    payload,
    make_track,
    create_tracks_df,
)
from tracklake.jobs.score import label_tracks
from tracklake.operators.cleaning import filter_training_rows
from tracklake.operators.features import impute_features
from tracklake.operators.messages import decode_tracks
from tracklake.plans import streams, streams_sql
from tracklake.schema import FEATURES, MESSAGE_SCHEMA
from tracklake.sources import storage
from tracklake.sources.tables import SCHEMAS, read_table, stream_files
from tracklake.streaming import monitors
from tracklake.streaming.scoring import score_new_tracks
from tracklake.streaming.upsert import CurrentTracksTable


@pytest.fixture
def in_three_runs(spark, tiny_dir, tmp_path, monkeypatch):
    """Run a job on three random splits of a table, crashing the second run just after its write."""
    original_move = storage.move

    def move_then_fail(*args, **kwargs):
        original_move(*args, **kwargs)
        raise OSError("made-up crash")

    def run_job(job, table_name):
        def process_split(split_df):
            append(split_df, tmp_path / "input")
            stream_df = stream_files(
                spark, str(tmp_path / "input"), SCHEMAS[table_name]
            )
            return job(stream_df, str(tmp_path / "job"))

        first_df, second_df, third_df = read_table(
            spark, tiny_dir, table_name
        ).randomSplit([1.0] * 3, seed=1)
        process_split(first_df)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(storage, "move", move_then_fail)
            process_split(second_df)
        return process_split(third_df)

    return run_job


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (monitors.monitor_outcomes, "track_messages", streams_sql.OUTCOME_COUNTS),
        (monitors.monitor_features, "track_messages", streams_sql.FEATURE_STATISTICS),
        (monitors.monitor_requests, "api_requests", streams_sql.REQUEST_OUTCOMES),
    ],
    ids=["outcomes", "features", "requests"],
)
def test_running_aggregates_survive_restarts(
    in_three_runs, tiny_dir, job, table, statement
):
    with connect_duckdb(tiny_dir) as conn:
        assert_same_rows(
            in_three_runs(job, table).collect(), conn.sql(statement).fetchall()
        )


def test_feature_statistics_on_empty_stream(spark, tmp_path):
    empty_stream_df = stream_files(
        spark, storage.ensure_folder(spark, f"{tmp_path}/topic"), MESSAGE_SCHEMA
    )
    stats = monitors.monitor_features(empty_stream_df, str(tmp_path / "job")).collect()
    assert_same_rows(stats, [(name, 0, 0, None, None) for name in FEATURES])


def test_streaming_scores_match_batch_scores(
    spark, in_three_runs, tiny_dir, model_folder, release
):
    def run_scoring(stream_df, job_dir):
        return score_new_tracks(stream_df, model_folder, job_dir)

    actual_df = in_three_runs(run_scoring, "track_messages")
    tracks_df = filter_training_rows(
        decode_tracks(read_table(spark, tiny_dir, "track_messages"))
    )
    expected_df = label_tracks(
        impute_features(tracks_df, release.means), release
    ).select(*actual_df.columns)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_genre_predictions_beat_majority_baseline_on_new_tracks(spark, data_dir):
    scored_pdf = (
        streams.stream_score_new_tracks(spark, data_dir)
        .toPandas()
        .sort_values("message_id")
    )
    deduped_pdf = scored_pdf.drop_duplicates("track_id").dropna(subset="genre")
    baseline_accuracy = deduped_pdf.genre.value_counts(normalize=True).iloc[0]
    assert (
        deduped_pdf.genre == deduped_pdf.predicted_genre
    ).mean() >= 2 * baseline_accuracy


@pytest.mark.parametrize(
    "rewrite_share", [0.0, 0.5, 100.0], ids=["always", "at_times", "never"]
)
def test_upsert_results_are_independent_of_compaction_threshold(
    spark, in_three_runs, tiny_dir, rewrite_share
):
    def run_upsert(stream_df, job_dir):
        table = CurrentTracksTable(spark, job_dir, rewrite_share)
        table.start_from(read_table(spark, tiny_dir, "tracks"))
        table.follow(stream_df)
        return table.read()

    with connect_duckdb(tiny_dir) as conn:
        expected = conn.sql(streams_sql.CURRENT_TRACKS).fetchall()
    assert_same_rows(in_three_runs(run_upsert, "track_messages").collect(), expected)


def test_late_or_replayed_messages_do_not_overwrite_newer_records(spark, tmp_path):
    table = CurrentTracksTable(spark, str(tmp_path))
    table.start_from(
        create_tracks_df(
            spark, [make_track(1), make_track(2), make_track(5, track_id="t2")]
        )
    )
    newer_payloads = [
        payload(1, genre="loses the tie"),
        payload(1, genre=None),
        payload(3),
    ]
    late_payloads = [
        payload(1, genre="late"),
        payload(3, genre="no number", popularity="n/a"),
    ]
    for _ in range(2):
        table.merge(
            create_messages_df(spark, newer_payloads, 10, seconds=[50, 50, 50]), 0
        )
        table.merge(create_messages_df(spark, late_payloads, 20, seconds=[10, 90]), 1)
        assert sorted(
            table.read().select("id", "genre", "origin", "message_id").collect()
        ) == [
            (1, None, "updated", 11),
            (3, "pop", "inserted", 12),
            (5, "pop", "kept", None),
        ]
