"""Tests for topic messages and the producer. The malformed payloads are synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    NAN,
    START,
    append,
    create_messages_df,
    payload,
    settings,
    make_track,
    create_tracks_df,
)
from tracklake.errors import MissingInputError
from tracklake.functions.times import epoch_micros, start_of_hour
from tracklake.jobs.publish import publish_exports
from tracklake.operators import messages
from tracklake.operators.frames import create_small_dataframe
from tracklake.plans.intake import publish_exports_to_topic
from tracklake.schema import TRACK_COLUMNS
from tracklake.sources.tables import SCHEMAS
from tracklake.sources.topics import (
    BrokerTopic,
    FolderTopic,
    from_broker_records,
    open_topic,
)


def test_rejected_messages_report_first_matching_reason(spark):
    invalid_payloads = [
        None,
        b"",
        b"\xc9" + payload(1),
        b"a,b",
        b"\n" + payload(1),
        payload(1) + b",",
    ]
    valid_payloads = [
        payload(1) + b"\r\nmore",
        payload(2, track_name='a,"b"\nc'),
        b"," * 19,
    ]
    messages_df = create_messages_df(spark, invalid_payloads + valid_payloads)
    rejected = (
        messages.filter_rejected_messages(messages_df).sort("message_id").collect()
    )
    assert [(row.reason, row.field_count) for row in rejected] == [
        ("empty", None),
        ("empty", None),
        ("encoding", None),
        ("width", 2),
        ("width", 0),
        ("width", 21),
    ]
    assert [row.payload for row in rejected] == invalid_payloads
    assert messages.decode_tracks(messages_df).count() == len(valid_payloads)


def test_encode_decode_round_trip_preserves_typed_rows(spark):
    titles = [
        '"',
        "\\",
        ' a,"b" ',
        "x\r",
        "\r\n",
        "NULL",
        "#1",
        "\x00",
        "🎶" * 9000,
        None,
    ]
    tempos = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, NAN, None]
    rows = [
        make_track(
            -(2**63) + i, track_name=title, genre=title, tempo=tempos[i % 5], key=None
        )
        for i, title in enumerate(titles)
    ]
    decoded = messages.decode_tracks(
        messages.encode_tracks(create_tracks_df(spark, rows))
    ).collect()
    assert repr([row.asDict() for row in decoded]) == repr(rows)
    assert list(decoded[0].asDict()) == list(TRACK_COLUMNS)


def test_time_functions_are_independent_of_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 1, 7)
    times_df = create_small_dataframe(
        spark, [[dst_gap_timestamp]], "time timestamp_ntz"
    )
    time_col = col("time")
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        actual = times_df.select(
            epoch_micros(time_col), start_of_hour(time_col)
        ).first()
    assert actual == (1_741_487_401_000_007, datetime(2025, 3, 9, 2))


def test_publish_normalizes_records_and_appends_to_topic(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_bytes(b'header\r\n "a","b"\t\r\n\r\n"1","x\r\ny",12" mix\r\nlast')
    topic = FolderTopic(str(tmp_path / "topic"))
    assert [publish_exports(spark, str(export_path), topic) for _ in range(2)] == [3, 3]
    published = topic.read(spark).sort("message_id").collect()
    assert [row.payload for row in published] == 2 * [
        b'" ""a""",b',
        b'1,"x\r\ny","12"" mix"',
        b"last",
    ]
    assert len({(row.topic_partition, row.topic_offset) for row in published}) == 6


@pytest.mark.parametrize("whole_file_bytes", [0, 10**9], ids=["split", "whole"])
def test_publish_preserves_record_order(spark, tmp_path, whole_file_bytes):
    records = [f'{i},"two\nlines"' if i % 3 else f"{i},one" for i in range(200)]
    (tmp_path / "export.csv").write_text("\n".join(["header", *records]))
    topic = FolderTopic(str(tmp_path / "topic"))
    export_path = str(tmp_path / "export.csv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        publish_exports(spark, export_path, topic, whole_file_bytes=whole_file_bytes)
    assert [
        row.payload.decode() for row in sorted(topic.read(spark).collect())
    ] == records


def test_publishes_all_exports_in_table_regardless_of_file_name(spark, tmp_path):
    names = ["", ".hidden", "2025/03:01.csv", "_draft.csv", "plain.csv.gz"]
    files = [(name, f"header\nin {name}!") for name in names]
    append(
        create_small_dataframe(spark, files, SCHEMAS["export_files"]),
        tmp_path / "export_files.parquet",
    )
    published = publish_exports_to_topic(spark, str(tmp_path)).collect()
    assert sorted(row.message for row in published) == sorted(
        f"in {name}!" for name in names
    )


def test_publish_requires_export_files_but_allows_empty_ones(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    exports_dir = tmp_path / "exports"
    with pytest.raises(MissingInputError, match="exports"):
        publish_exports(spark, str(exports_dir), topic)
    exports_dir.mkdir()
    with pytest.raises(MissingInputError, match="exports"):
        publish_exports(spark, str(exports_dir), topic)
    (exports_dir / "empty.csv").write_text("")
    assert publish_exports(spark, str(exports_dir), topic) == 0


def test_broker_addresses_and_options():
    topic = open_topic("kafka://one.invalid:9092,two.invalid:9092/feed")
    assert topic == BrokerTopic("one.invalid:9092,two.invalid:9092", "feed")
    assert open_topic("hdfs:///feed") == FolderTopic("hdfs:///feed")
    assert topic.idle_seconds == 60
    servers = {"kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092"}
    assert topic.producer_options() == servers | {
        "topic": "feed",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.compression.type": "gzip",
        "kafka.linger.ms": "20",
        "kafka.batch.size": "32768",
    }
    assert topic.consumer_options() == servers | {
        "subscribe": "feed",
        "groupIdPrefix": "tracklake",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10000000",
        "kafka.max.poll.records": "10000",
        "kafka.fetch.max.bytes": "52428800",
    }


def test_broker_records_convert_to_messages_in_partition_order(spark):
    rows = [(b"late", 0, 1, START), (b"other", 7, 0, START), (b"early", 0, 0, START)]
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    messages_df = from_broker_records(create_small_dataframe(spark, rows, schema))
    assert messages_df.dtypes == create_messages_df(spark, []).dtypes
    sorted_rows = messages_df.sort("message_id").collect()
    assert [row.payload for row in sorted_rows] == [b"early", b"other", b"late"]
