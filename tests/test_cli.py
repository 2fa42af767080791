"""End-to-end tests for the CLI. The truncated records are synthetic."""

import json

from tests.helpers import (
    append,
    create_messages_df,
    payload,
    make_track,
    create_tracks_df,
)
from tracklake.cli import main
from tracklake.sources.commits import read_current_table
from tracklake.sources.tables import table_path
from tracklake.streaming.upsert import CurrentTracksTable


def run_cli(*args):
    return main(list(map(str, args)))


def test_streaming_commands_run_end_to_end(
    spark, model_folder, tiny_dir, tmp_path, capsys
):
    topic = tmp_path / "topic"
    snapshot_path = tmp_path / "listed"
    append(
        create_messages_df(
            spark, [payload(1), payload(1), b"cut,off"], seconds=[5, 5, 6]
        ),
        topic,
    )
    append(create_tracks_df(spark, [make_track(1), make_track(2)]), snapshot_path)

    def count_output_rows(job):
        return spark.read.parquet(str(tmp_path / job / "rows")).count()

    assert run_cli("label", model_folder, topic, tmp_path / "labelled") == 0
    assert run_cli("drop-resends", topic, tmp_path / "sendings") == 0
    assert (count_output_rows("labelled"), count_output_rows("sendings")) == (2, 1)

    assert run_cli("upsert", topic, tmp_path / "current") == 1
    assert (
        run_cli("upsert", topic, tmp_path / "current", "--start-from", snapshot_path)
        == 0
    )
    current_df = (
        CurrentTracksTable(spark, str(tmp_path / "current"))
        .read()
        .select("id", "origin")
    )
    assert sorted(current_df.collect()) == [(1, "updated"), (2, "kept")]

    assert run_cli("monitor-topic", topic, tmp_path / "figures") == 0
    assert (
        run_cli(
            "monitor-requests", table_path(tiny_dir, "api_requests"), tmp_path / "hours"
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("width", "danceability", "/recommend"))


def test_plan_command_runs_named_plan(spark, tiny_dir, tmp_path):
    assert run_cli("plan", "feature_profile", tiny_dir, "--output", tmp_path) == 0
    assert read_current_table(spark, str(tmp_path)).count() == 9


def test_missing_input_is_reported_without_a_traceback(spark, tmp_path, capsys):
    assert run_cli("train", tmp_path / "nowhere", tmp_path / "models") == 1
    assert "Cannot find the batch folder" in capsys.readouterr().err
