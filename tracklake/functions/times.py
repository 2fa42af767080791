"""Arithmetic on timezone-naive (``timestamp_ntz``) columns.

Most Spark datetime functions first convert to the session time zone, which shifts timestamps
that fall in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    seconds = (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
