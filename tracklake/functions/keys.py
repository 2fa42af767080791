"""Integer keys for track IDs, shared by training and serving to keep them consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

# Number of synthetic users that item keys are bucketed into.
USER_BUCKETS = 100_000

_MAX_INT = 2**31 - 1


def item_key(track_id: Column) -> Column:
    """Return the absolute Murmur3 hash of ``track_id``, or 42 for null.

    The hash is clamped to ``-_MAX_INT`` first because ``abs`` overflows on the minimum integer.
    """
    return F.abs(greatest(F.hash(track_id), lit(-_MAX_INT)))


def user_bucket(key: Column) -> Column:
    """Map an item ``key`` to the synthetic user that rates it when there is no listener data."""
    return key % USER_BUCKETS
