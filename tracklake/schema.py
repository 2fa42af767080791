"""Schemas and column names shared across jobs."""

from collections.abc import Mapping


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def imputed_name(feature: str) -> str:
    """Return the name of the imputed column for ``feature``."""
    return f"{feature}_imputed"


# The fields of a track record, in the order in which CSV files and messages list them.
TRACK_TYPES = {
    "id": "bigint",
    "artist_name": "string",
    "track_name": "string",
    "track_id": "string",
    "popularity": "string",
    "year": "string",
    "genre": "string",
    "danceability": "double",
    "energy": "double",
    "key": "int",
    "loudness": "double",
    "mode": "int",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "duration_ms": "int",
    "time_signature": "int",
}
TRACK_COLUMNS = tuple(TRACK_TYPES)
TRACK_SCHEMA = to_ddl_schema(TRACK_TYPES)

# The audio features used as model inputs, in feature vector order.
FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)
IMPUTED_FEATURES = tuple(map(imputed_name, FEATURES))

# The track columns included in a recommendation.
DETAIL_COLUMNS = ("track_id", "track_name", "artist_name", "genre")

MESSAGE_POSITION_COLUMNS = ("message_id", "topic_partition", "topic_offset")
MESSAGE_SCHEMA = (
    "message_id bigint, topic_partition int, topic_offset bigint, sent_at timestamp_ntz, "
    "payload binary"
)
REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, endpoint string, body string"
)
