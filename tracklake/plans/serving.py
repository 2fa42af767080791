"""Model serving plans for the request log, from single endpoints to the end-to-end pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs import answers
from tracklake.jobs.chain import run_pipeline, service_folder
from tracklake.jobs.compare import count_changes
from tracklake.models.release import CATALOGUE, CLASSIFIER, CLUSTERER, RECOMMENDER
from tracklake.operators import requests as api
from tracklake.plans.inputs import (
    create_export_folder,
    read_requests,
    stored_release,
    train_and_save_models,
    train_and_load_release,
)
from tracklake.session import run_concurrently
from tracklake.sources.commits import replace_table
from tracklake.sources.tables import stream_table
from tracklake.sources.workspace import new_scratch_path
from tracklake.streaming.runner import await_termination
from tracklake.streaming.service import read_responses, start_service


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten tracks per request using the saved recommender and catalogue."""
    release = train_and_load_release(spark, data_dir, RECOMMENDER, CATALOGUE)
    requests = read_requests(spark, data_dir, api.RECOMMEND)
    return _store_responses(answers.answer_recommendations(requests, release))


def serve_genre_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each genre request using the saved classifier."""
    release = train_and_load_release(spark, data_dir, CLASSIFIER)
    return _store_responses(
        answers.answer_genres(
            read_requests(spark, data_dir, api.PREDICT_GENRE), release
        )
    )


def serve_song_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cluster and its description to each cluster request using the saved clusterer."""
    release = train_and_load_release(spark, data_dir, CLUSTERER)
    return _store_responses(
        answers.answer_clusters(
            read_requests(spark, data_dir, api.CLUSTER_SONG), release
        )
    )


def serve_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream for all endpoints, with one JSON response per distinct request."""
    requests = stream_table(spark, data_dir, "api_requests")
    folder = new_scratch_path(spark, "service")
    await_termination(
        start_service(requests, train_and_save_models(spark, data_dir), folder)
    )
    return read_responses(spark, folder).select(
        "request_id", "endpoint", "status", "response"
    )


def run_exports_to_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports, ingest them, train on the batches and serve every request."""
    requests = stream_table(spark, data_dir, "api_requests")
    folder = new_scratch_path(spark, "chain")
    run_pipeline(create_export_folder(spark, data_dir), requests, folder)
    return read_responses(spark, service_folder(folder)).drop(
        "response", "model_version"
    )


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that differ between the serving and next releases, per model."""
    loaders = (
        partial(stored_release, spark, data_dir, name) for name in ("serving", "next")
    )
    return count_changes(
        *run_concurrently(spark, loaders), read_requests(spark, data_dir)
    )


def _store_responses(answered: DataFrame) -> DataFrame:
    """Write the responses to a scratch table and return its typed result columns."""
    stored_df = replace_table(
        answered, new_scratch_path(answered.sparkSession, "responses")
    )
    return stored_df.drop("endpoint", "response")
