"""Encode, validate and decode track records as topic messages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    when,
)

from tracklake.functions import csv_text
from tracklake.functions.numbers import parse_field
from tracklake.operators.frames import with_column_no_pushdown
from tracklake.schema import TRACK_COLUMNS, TRACK_TYPES

ACCEPTED = "accepted"
EMPTY = "empty"
BAD_ENCODING = "encoding"
BAD_WIDTH = "width"


def encode_records(records: DataFrame) -> DataFrame:
    """Encode each CSV ``record``, of any field count, as a trimmed, minimally quoted payload."""
    message = csv_text.strip_white_space(csv_text.tidy_record(col("record")))
    return records.select(message.cast("binary").alias("payload"))


def encode_tracks(tracks: DataFrame) -> DataFrame:
    """Encode each typed track row as a ``payload``. All values round-trip except empty strings."""
    fields = [
        (
            csv_text.quote_field(col(name))
            if dtype == "string"
            else col(name).cast("string")
        )
        for name, dtype in TRACK_TYPES.items()
    ]
    message = array_join(array(*fields), ",", null_replacement="")
    return tracks.select(message.cast("binary").alias("payload"))


def payload_text() -> Column:
    """Return the message ``payload`` as a UTF-8 string."""
    return col("payload").cast("string")


def payload_size() -> Column:
    """Return the size of the message ``payload`` in bytes, or 0 if it is null."""
    return coalesce(octet_length("payload"), lit(0))


def is_accepted() -> Column:
    """Return whether a message passed :func:`validate_messages`."""
    return col("outcome") == ACCEPTED


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the validation ``outcome`` and, for non-empty UTF-8 payloads, the ``field_count``.

    A message is accepted if it is valid UTF-8 and its first record has as many fields as the
    track schema. Field values are not validated.
    """
    text = payload_text()
    field_count = col("field_count")
    is_empty = payload_size() == 0
    count_expr = when(~is_empty & is_valid_utf8(text), csv_text.count_fields(text))
    outcome = (
        when(is_empty, EMPTY)
        .when(field_count.isNull(), BAD_ENCODING)
        .when(field_count != len(TRACK_COLUMNS), BAD_WIDTH)
        .otherwise(ACCEPTED)
    )
    return with_column_no_pushdown(messages, "field_count", count_expr).withColumn(
        "outcome", outcome
    )


def filter_accepted_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that pass validation."""
    return (
        validate_messages(messages).filter(is_accepted()).drop("outcome", "field_count")
    )


def filter_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the raw rejected messages with ``reason``, ``field_count`` and ``byte_count``."""
    rejected_df = validate_messages(messages).filter(~is_accepted())
    return rejected_df.withColumnRenamed("outcome", "reason").withColumn(
        "byte_count", payload_size()
    )


def decode_tracks(
    messages: DataFrame, field_types: Mapping[str, str] = TRACK_TYPES
) -> DataFrame:
    """Decode accepted messages, replacing the payload with the track fields in ``field_types``."""
    return with_track_fields(
        filter_accepted_messages(messages), payload_text(), field_types
    ).drop("payload")


def with_track_fields(
    df: DataFrame, record: Column, field_types: Mapping[str, str] = TRACK_TYPES
) -> DataFrame:
    """Add the track fields in ``field_types``, parsed by position from a CSV ``record``.

    A missing, empty or unparseable field becomes null without affecting the others.
    """
    fields = col("_fields")
    columns = {
        name: parse_field(get(fields, TRACK_COLUMNS.index(name)), dtype)
        for name, dtype in field_types.items()
    }
    split_df = with_column_no_pushdown(df, "_fields", csv_text.split_fields(record))
    return split_df.withColumns(columns).drop("_fields")


def string_field_types(*names: str) -> dict[str, str]:
    """Return a type mapping that reads the given track fields as strings."""
    return dict.fromkeys(names, "string")
