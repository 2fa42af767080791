"""Streaming plans that process all logged messages and requests, then stop."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.messages import (
    string_field_types,
    payload_text,
    with_track_fields,
)
from tracklake.plans.inputs import train_and_save_models
from tracklake.sources.tables import read_table, stream_table
from tracklake.sources.workspace import new_scratch_path
from tracklake.streaming import monitors
from tracklake.streaming.copies import store_first_sendings
from tracklake.streaming.scoring import SCORING_ARTIFACTS, score_new_tracks
from tracklake.streaming.upsert import CurrentTracksTable


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of accepted and rejected messages per topic partition."""
    return monitors.monitor_outcomes(
        _stream_messages(spark, data_dir), new_scratch_path(spark, "outcomes")
    )


def stream_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running means and standard deviations of the audio features on the topic."""
    return monitors.monitor_features(
        _stream_messages(spark, data_dir), new_scratch_path(spark, "features")
    )


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of distinct requests per hour, endpoint and status."""
    requests = stream_table(spark, data_dir, "api_requests")
    return monitors.monitor_requests(
        requests, new_scratch_path(spark, "request_outcomes")
    )


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate track messages, dropping retries and redeliveries."""
    deduplicated_df = store_first_sendings(
        _stream_messages(spark, data_dir), new_scratch_path(spark, "sendings")
    )
    output_fields = string_field_types("id", "track_id", "popularity")
    return with_track_fields(deduplicated_df, payload_text(), output_fields).select(
        "sent_at", *output_fields
    )


def stream_score_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre and a cluster for each track on the topic using saved models."""
    models_dir = train_and_save_models(spark, data_dir, *SCORING_ARTIFACTS)
    return score_new_tracks(
        _stream_messages(spark, data_dir), models_dir, new_scratch_path(spark, "scored")
    )


def upsert_tracks_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's records into the track table and return one current row per track.

    The latest record by ``sent_at`` replaces the whole row, so late data never overwrites newer data.
    """
    table = CurrentTracksTable(spark, new_scratch_path(spark, "current_tracks"))
    table.start_from(read_table(spark, data_dir, "tracks"))
    table.follow(_stream_messages(spark, data_dir))
    return table.read()


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "track_messages")
