"""Tests for the consumer: batch files, the batch limit, restarts and failure recovery.

The malformed messages are synthetic.
"""

import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from tests.helpers import START, append, parse_csv_records, create_messages_df, payload
from tracklake.errors import MissingInputError, UnusableInputError
from tracklake.operators.frames import create_small_dataframe
from tracklake.schema import TRACK_COLUMNS
from tracklake.sources.tables import stream_files, table_path
from tracklake.sources.topics import BrokerTopic, FolderTopic, from_broker_records
from tracklake.streaming import intake
from tracklake.streaming.intake import (
    ingest,
    read_journal,
    read_stored_records,
    summarize_batches,
)


class IntakeHarness:
    """Manage a test topic and an intake folder. Each record's ``id`` equals its message ID."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.topic = FolderTopic(str(folder / "topic"), files_per_delivery=1)
        self.folder = folder / "intake"
        self.sent = 0

    def send(self, count, broken=()):
        ids = range(self.sent, self.sent + count)
        payloads = [
            b"cut,off" if message_id in broken else payload(message_id)
            for message_id in ids
        ]
        out_of_order_df = create_messages_df(self.spark, payloads, self.sent).sort(
            "topic_partition"
        )
        append(out_of_order_df, self.topic.path)
        self.sent += count

    def ingest(self, batch_size=10, max_batches=None, **options):
        return ingest(
            self.spark, self.topic, str(self.folder), batch_size, max_batches, **options
        )

    def files(self):
        return sorted((self.folder / "batches").glob("[!.]*"))

    def batches(self):
        ids = []
        for batch_no, path in enumerate(self.files(), start=1):
            header, *records = parse_csv_records(path.read_bytes().decode())
            assert (path.name, tuple(header)) == (
                f"batch_{batch_no}.csv",
                TRACK_COLUMNS,
            )
            ids.append([int(record[0]) for record in records])
        return ids


def chunks(ids, size=10):
    ids = list(ids)
    return [ids[start : start + size] for start in range(0, len(ids), size)]


@pytest.fixture
def feed(spark, tmp_path):
    return IntakeHarness(spark, tmp_path)


def test_batch_files_span_micro_batches_and_skip_malformed_messages(spark, feed):
    malformed_ids = {0, 11, 12, 13, 27}
    for count in (4, 7, 3, 14):
        feed.send(count, malformed_ids)
    progress = feed.ingest()
    assert (progress.accepted, progress.skipped, progress.batches) == (23, 5, 3)
    assert feed.batches() == chunks(i for i in range(28) if i not in malformed_ids)
    summary_df = summarize_batches(read_journal(spark, str(feed.folder)))
    assert sorted(summary_df.collect()) == [
        (1, 10, 1, 10, 1),
        (2, 10, 14, 23, 3),
        (3, 3, 24, 26, 0),
    ]


def test_restart_fills_partial_batch_without_rewriting_other_files(feed):
    feed.send(15)
    feed.ingest()
    first_batch_mtime = feed.files()[0].stat().st_mtime_ns
    feed.send(8)
    feed.ingest()
    assert feed.batches() == chunks(range(23))
    assert feed.files()[0].stat().st_mtime_ns == first_batch_mtime

    mtimes_before = [path.stat().st_mtime_ns for path in feed.files()]
    assert feed.ingest().accepted == 23
    assert [path.stat().st_mtime_ns for path in feed.files()] == mtimes_before


def test_full_batches_only_defers_partial_batch(feed):
    for count, expected_written in ((15, 10), (3, 10), (8, 20)):
        feed.send(count)
        feed.ingest(full_batches_only=True)
        assert feed.batches() == chunks(range(expected_written))
    feed.ingest()
    assert feed.batches() == chunks(range(26))


def test_max_batches_stops_ingestion_without_data_loss(feed):
    feed.send(25)
    feed.send(12)
    for _ in range(2):
        assert feed.ingest(max_batches=2).accepted == 20
        assert feed.batches() == chunks(range(20))
    feed.ingest(max_batches=3)
    assert feed.batches() == chunks(range(30))
    feed.ingest()
    assert feed.batches() == chunks(range(37))


def test_backlog_is_committed_in_id_ranges(feed):
    malformed_ids = {0, 6, 7, 30}
    feed.send(31, malformed_ids)
    progress = feed.ingest(step_messages=7)
    assert (progress.accepted, progress.skipped, progress.last_record_id) == (27, 4, 29)
    assert feed.batches() == chunks(i for i in range(31) if i not in malformed_ids)
    assert len(list((feed.folder / "journal").iterdir())) == 5


def test_max_batches_skips_reading_payloads_beyond_required_id_range(feed, monkeypatch):
    feed.send(3000)
    guarded_payload = when(col("message_id") < 1000, col("payload")).otherwise(
        raise_error("read")
    )
    original_read_paths = FolderTopic.read_paths
    monkeypatch.setattr(
        FolderTopic,
        "read_paths",
        lambda *args: original_read_paths(*args).withColumn("payload", guarded_payload),
    )
    assert feed.ingest(max_batches=3).accepted == 30


def test_batch_count_is_unlimited_by_default(spark, feed):
    feed.send(9)
    assert ingest(spark, feed.topic, str(feed.folder), 2).batches == 5


def test_batch_files_match_stored_records(spark, data_dir, tmp_path):
    topic = FolderTopic(table_path(data_dir, "track_messages"))
    progress = ingest(spark, topic, str(tmp_path), 1000, step_messages=1500)
    file_records = [
        (batch_no, row_no, *(field or None for field in record))
        for batch_no in range(1, progress.batches + 1)
        for row_no, record in enumerate(
            parse_csv_records(
                (tmp_path / f"batches/batch_{batch_no}.csv").read_bytes().decode()
            )
        )
        if row_no
    ]
    assert file_records == [
        row[1:] for row in sorted(read_stored_records(spark, str(tmp_path)).collect())
    ]


def test_micro_batch_replay_after_failure_is_idempotent(spark, feed, monkeypatch):
    def fail_write(*_args, **_kwargs):
        raise OSError("disk full")

    feed.send(7)
    feed.ingest()
    feed.send(18)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(intake, "write_files", fail_write)
        feed.ingest()
    feed.send(2)
    assert feed.ingest().accepted == 27
    assert feed.batches() == chunks(range(27))
    assert read_journal(spark, str(feed.folder)).count() == 27


def test_partial_batch_is_flushed_on_query_failure(feed, tmp_path):
    feed.send(4)
    # Simulate a corrupt topic file.
    (tmp_path / "topic" / "damaged.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        feed.ingest()
    assert feed.batches() == [[0, 1, 2, 3]]


@pytest.mark.parametrize("count", [0, 3])
def test_empty_batches_are_not_written(feed, count):
    feed.send(count, broken=range(count))
    progress = feed.ingest(max_batches=3)
    assert (progress.accepted, progress.skipped, feed.batches()) == (0, count, [])


def test_live_topic_is_consumed_until_idle_timeout(feed):
    feed.send(3)
    feed.topic = FolderTopic(feed.topic.path, idle_seconds=2)
    start_time = time.monotonic()
    feed.ingest()
    assert time.monotonic() - start_time >= 2
    assert feed.batches() == [[0, 1, 2]]


def test_broker_topic_ingestion_preserves_partition_order(spark, feed, monkeypatch):
    """Stub the broker connection with a file stream that has Spark's Kafka source columns."""
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    rows = [(i % 3, i // 3, START, payload(i)) for i in reversed(range(14))]
    append(create_small_dataframe(spark, rows, schema), feed.topic.path)
    records_df = stream_files(spark, feed.topic.path, schema)
    monkeypatch.setattr(
        BrokerTopic, "stream", lambda *_: from_broker_records(records_df)
    )
    feed.topic = BrokerTopic("made-up-host:9092", idle_seconds=1)
    feed.ingest()
    assert feed.batches() == chunks(range(14))


def test_rejects_missing_topic_changed_batch_size_and_unmanaged_files(
    spark, feed, tmp_path
):
    with pytest.raises(MissingInputError, match="topic"):
        feed.ingest()
    feed.send(3)
    feed.ingest()
    with pytest.raises(UnusableInputError, match="batches of 10 rows"):
        feed.ingest(batch_size=5)

    unmanaged_file = tmp_path / "other" / "batches" / "batch_1.csv"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("kept")
    with pytest.raises(UnusableInputError, match="did not write"):
        ingest(spark, feed.topic, str(tmp_path / "other"))
    assert unmanaged_file.read_text() == "kept"
