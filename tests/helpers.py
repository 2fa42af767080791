"""Helpers for building small test inputs and comparing results. All test data is synthetic."""

import csv
import io
import math
import re
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb

from tracklake.operators.frames import create_small_dataframe
from tracklake.schema import (
    FEATURES,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    TRACK_COLUMNS,
    TRACK_SCHEMA,
)
from tracklake.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 3)
HEADER = ",".join(TRACK_COLUMNS)


def make_track(row_id, **overrides):
    """Build a track row as a dict, applying ``overrides`` to the default values."""
    row = (
        dict.fromkeys(TRACK_COLUMNS, 1) | dict.fromkeys(FEATURES, 0.5) | {"id": row_id}
    )
    text_fields = {
        "artist_name": "Artist",
        "track_name": f"Song {row_id}",
        "track_id": f"t{row_id}",
    }
    return (
        row
        | text_fields
        | {"popularity": "50", "year": "2020", "genre": "pop"}
        | overrides
    )


def create_tracks_df(spark, rows):
    return create_small_dataframe(
        spark, [list(row.values()) for row in rows], TRACK_SCHEMA
    )


def csv_line(fields):
    """Serialize ``fields`` with ``csv.writer``, omitting the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def parse_csv_records(text):
    """Parse ``text`` with ``csv.reader``, treating a bare CR as a literal character."""
    records = csv.reader(io.StringIO(re.sub("\r(?!\n)", "\0", text), newline=""))
    return [
        [field.replace("\0", "\r") for field in record] for record in records if record
    ]


def payload(row_id, **overrides):
    return csv_line(make_track(row_id, **overrides).values()).encode()


def create_messages_df(spark, payloads, first_id=0, seconds=None):
    """Create messages with consecutive ids, one second apart unless ``seconds`` gives time offsets."""
    ids = range(first_id, first_id + len(payloads))
    rows = [
        (
            message_id,
            message_id % 2,
            message_id // 2,
            START + timedelta(seconds=second),
            content,
        )
        for message_id, second, content in zip(
            ids, seconds or ids, payloads, strict=True
        )
    ]
    return create_small_dataframe(spark, rows, MESSAGE_SCHEMA)


def create_requests_df(spark, calls, first_id=0):
    """Create requests with consecutive ids from (endpoint, body) pairs."""
    rows = [
        (request_id, START, *call)
        for request_id, call in enumerate(calls, start=first_id)
    ]
    return create_small_dataframe(spark, rows, REQUEST_SCHEMA)


def append(df, output_dir):
    """Append ``df`` to ``output_dir`` as a single Parquet file."""
    df.coalesce(1).write.mode("append").parquet(str(output_dir))


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected, strict=True):
        assert _values_equal(left, right), f"{left} != {right}"


def assert_matches_sql(result_df, query, data_dir):
    """Assert that ``result_df`` has the same columns and rows as DuckDB returns for ``query``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, _format_rounded(row)


def _format_rounded(value):
    if isinstance(value, list | tuple):
        return str([_format_rounded(element) for element in value])
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _values_equal(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
