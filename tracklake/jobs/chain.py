"""End-to-end pipeline: publish, ingest, train and serve."""

import logging

from pyspark.sql import DataFrame

from tracklake.jobs.publish import publish_exports
from tracklake.jobs.train import train_on_batches
from tracklake.models.release import CATALOGUE, load_release
from tracklake.sources.topics import FolderTopic
from tracklake.streaming.intake import BATCH_SIZE, batch_folder, ingest
from tracklake.streaming.runner import await_termination
from tracklake.streaming.service import read_responses, start_service

log = logging.getLogger(__name__)


def run_pipeline(
    exports_path: str, requests_df: DataFrame, folder: str, batch_size: int = BATCH_SIZE
) -> dict[str, int]:
    """Run all stages on the CSV exports and request stream, and return row counts per stage.

    Stages exchange data only through their outputs under ``folder``: ``topic``, ``intake``,
    ``models`` and ``service``. Rerunning with the same folder appends to the earlier exports.
    """
    spark = requests_df.sparkSession
    topic = FolderTopic(f"{folder}/topic")
    intake_folder = f"{folder}/intake"
    model_folder = f"{folder}/models"

    published_count = publish_exports(spark, exports_path, topic)
    progress = ingest(spark, topic, intake_folder, batch_size)
    train_on_batches(spark, batch_folder(intake_folder), model_folder)
    await_termination(start_service(requests_df, model_folder, service_folder(folder)))

    row_counts = {
        "published": published_count,
        "ingested": progress.accepted,
        "trained_on": load_release(spark, model_folder, [CATALOGUE]).catalogue.count(),
        "answered": read_responses(spark, service_folder(folder)).count(),
    }
    log.info("Rows per stage: %s", row_counts)
    return row_counts


def service_folder(folder: str) -> str:
    """Return the path for service state and responses under the pipeline's ``folder``."""
    return f"{folder}/service"
