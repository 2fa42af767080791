"""Tests for producer and consumer progress logging, using synthetic records."""

from tests.helpers import connect_duckdb
from tests.test_intake import IntakeHarness
from tracklake.jobs.publish import publish_exports
from tracklake.plans import intake, intake_sql
from tracklake.plans.shared_sql import MESSAGES
from tracklake.sources.progress import ProgressLog, read_progress
from tracklake.sources.topics import FolderTopic


def get_log_entries(progress_df):
    rows = progress_df.sort("job", "record_count", progress_df.kind.desc()).collect()
    for job in {row.job for row in rows}:
        elapsed_times = [row.elapsed_seconds for row in rows if row.job == job]
        assert elapsed_times == sorted(elapsed_times) and elapsed_times[0] > 0
    assert all(
        row.records_per_second == row.record_count / row.elapsed_seconds for row in rows
    )
    return [row[:4] for row in rows]


def test_producer_logs_progress_before_all_files_are_sent(spark, tmp_path, monkeypatch):
    exports_dir = tmp_path / "exports"
    log_dir = str(tmp_path / "log")
    exports_dir.mkdir()
    for i in range(6):
        (exports_dir / f"{i}.csv").write_text("header\na\n \nb\n")
    original_send, entry_counts = FolderTopic.send, []

    def spy_send(topic, payloads):
        entry_counts.append(read_progress(spark, log_dir).count())
        original_send(topic, payloads)

    monkeypatch.setattr(FolderTopic, "send", spy_send)
    topic = FolderTopic(str(tmp_path / "topic"))
    progress_log = ProgressLog(spark, log_dir, "publish", 2)
    assert (
        publish_exports(
            spark, str(exports_dir), topic, step_bytes=20, progress_log=progress_log
        )
        == 18
    )
    assert entry_counts[0] == 0 < entry_counts[-1]
    expected_progress = [
        ("publish", "progress", count, None) for count in range(2, 13, 2)
    ]
    assert get_log_entries(read_progress(spark, log_dir)) == [
        *expected_progress,
        ("publish", "final", 12, None),
    ]


def test_skipped_messages_and_ranges_do_not_duplicate_log_entries(spark, tmp_path):
    harness = IntakeHarness(spark, tmp_path)
    log_dir = str(tmp_path / "log")
    harness.send(15, broken={5, 6, 7, 14})
    harness.ingest(
        step_messages=6, progress_log=ProgressLog(spark, log_dir, "ingest", 5)
    )
    entries = [row[1:] for row in get_log_entries(read_progress(spark, log_dir))]
    assert entries == [("progress", 5, 4), ("progress", 10, 12), ("final", 11, 13)]


def test_progress_log_matches_duckdb_on_stored_tables(spark, data_root):
    with connect_duckdb(f"{data_root}/sf0.1") as conn:
        published_count = len(conn.sql(intake_sql.PUBLISHED_MESSAGES).fetchall())
        ids = conn.sql(
            f"WITH {MESSAGES} SELECT message_id FROM accepted ORDER BY 1"
        ).fetchall()
    assert get_log_entries(
        intake.log_running_progress(spark, f"{data_root}/sf0.1")
    ) == [
        *(
            ("ingest", "progress", count, *ids[count - 1])
            for count in range(10_000, len(ids) + 1, 10_000)
        ),
        ("ingest", "final", len(ids), *ids[-1]),
        *(
            ("publish", "progress", count, None)
            for count in range(10_000, published_count + 1, 10_000)
        ),
        ("publish", "final", published_count, None),
    ]
