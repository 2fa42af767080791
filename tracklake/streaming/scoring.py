"""Streaming inference: predict a genre and a cluster for tracks arriving on the topic."""

from pyspark.sql import DataFrame

from tracklake.jobs.score import label_tracks
from tracklake.models.release import CLASSIFIER, CLUSTERER, MEANS, load_release
from tracklake.operators.cleaning import filter_training_rows
from tracklake.operators.features import impute_features
from tracklake.operators.frames import repartition_small_scan
from tracklake.operators.messages import decode_tracks
from tracklake.schema import to_ddl_schema
from tracklake.streaming.runner import (
    await_termination,
    open_micro_batch_table,
    start_stream,
    make_idempotent_writer,
)

SCORING_ARTIFACTS = (CLASSIFIER, CLUSTERER, MEANS)
SCORED_TYPES = {
    "message_id": "bigint",
    "track_id": "string",
    "genre": "string",
    "filled_count": "int",
    "predicted_genre": "string",
    "cluster_id": "int",
}


def score_new_tracks(messages: DataFrame, model_folder: str, folder: str) -> DataFrame:
    """Score new valid messages, append them to a table in ``folder`` and return that table.

    Missing features are imputed with the training means, so results match catalogue scoring.
    """
    spark = messages.sparkSession
    release = load_release(spark, model_folder, SCORING_ARTIFACTS)

    def score_micro_batch(df: DataFrame) -> DataFrame:
        tracks = filter_training_rows(decode_tracks(repartition_small_scan(df)))
        return label_tracks(impute_features(tracks, release.means), release).select(
            *SCORED_TYPES
        )

    table = open_micro_batch_table(spark, folder)
    await_termination(
        start_stream(messages, folder, make_idempotent_writer(table, score_micro_batch))
    )
    return table.read(to_ddl_schema(SCORED_TYPES))
