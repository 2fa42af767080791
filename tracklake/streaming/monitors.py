"""Running metrics for the track topic and the request stream.

Each function processes its stream's new input and returns cumulative metrics for all input so far.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tracklake.functions.times import start_of_hour
from tracklake.operators.audits import count_outcomes
from tracklake.operators.cleaning import filter_training_rows
from tracklake.operators.features import profile_features
from tracklake.operators.frames import create_small_dataframe
from tracklake.operators.messages import decode_tracks
from tracklake.operators.requests import with_status
from tracklake.schema import FEATURES, TRACK_TYPES
from tracklake.streaming.copies import drop_copies
from tracklake.streaming.runner import (
    await_termination,
    open_micro_batch_table,
    start_stream,
    make_idempotent_writer,
)


def monitor_outcomes(messages: DataFrame, folder: str) -> DataFrame:
    """Count accepted and skipped messages by topic partition and reason."""
    return _write_metric_snapshots(count_outcomes(messages), folder)


def monitor_features(messages: DataFrame, folder: str) -> DataFrame:
    """Compute each feature's counts, mean and standard deviation over training-eligible records."""
    field_types = {name: TRACK_TYPES[name] for name in ("popularity", *FEATURES)}
    profile_df = profile_features(
        filter_training_rows(decode_tracks(messages, field_types))
    ).select(
        "feature",
        "valid_count",
        (col("null_count") + col("nan_count")).alias("missing_count"),
        "mean",
        "stddev",
    )
    metrics_df = _write_metric_snapshots(profile_df, folder)
    features = create_small_dataframe(
        messages.sparkSession, [[name] for name in FEATURES], "feature string"
    )
    return features.join(metrics_df, "feature", "left").fillna(
        0, ["valid_count", "missing_count"]
    )


def monitor_requests(requests: DataFrame, folder: str) -> DataFrame:
    """Count distinct requests by hour, endpoint and status. Late data is never dropped."""
    group_keys = ["hour_start", "endpoint", "status"]
    status_df = with_status(requests).withColumn(
        "hour_start", start_of_hour(col("received_at"))
    )
    deduplicated_df = drop_copies(
        status_df.select("request_id", *group_keys), "request_id"
    )
    counts = deduplicated_df.groupBy(*group_keys).agg(count("*").alias("request_count"))
    return _write_metric_snapshots(counts, folder, large_state=True)


def _write_metric_snapshots(
    metrics_df: DataFrame, folder: str, large_state: bool = False
) -> DataFrame:
    """Write a complete metrics snapshot per micro-batch, then read back only the latest one."""
    snapshots = open_micro_batch_table(metrics_df.sparkSession, folder)
    schema = metrics_df.schema.toDDL()
    writer = make_idempotent_writer(snapshots)
    await_termination(
        start_stream(
            metrics_df, folder, writer, output_mode="complete", large_state=large_state
        )
    )
    latest_id = snapshots.latest()
    return snapshots.read(schema, None if latest_id is None else [latest_id])
