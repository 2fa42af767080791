"""Plans that parse the request log and compare it with the training data and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tracklake.models.clusterer import describe_cluster
from tracklake.operators import request_reports
from tracklake.operators import requests as api
from tracklake.operators.features import impute_features, fit_scale
from tracklake.operators.interactions import filter_rated_rows
from tracklake.plans.inputs import (
    read_training_tracks,
    read_requests,
    load_stored_clusterer,
)
from tracklake.schema import FEATURES, IMPUTED_FEATURES


def parse_feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each genre or cluster request into a status and nine numeric features.

    Missing features default to 0. Any value that is not a finite number fails the whole request.
    """
    requests = read_requests(spark, data_dir, api.PREDICT_GENRE, api.CLUSTER_SONG)
    return api.fill_missing_features(api.parse_features(requests)).drop("body")


def parse_liked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation request's status, first liked track and user bucket."""
    parsed = _read_liked_requests(spark, data_dir)
    return parsed.select(
        "request_id", "status", "liked_count", "first_liked", "user_id"
    )


def failed_request_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests by reason, which the error responses do not include."""
    return request_reports.count_failures(read_requests(spark, data_dir))


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recommendation requests whose first liked track the recommender was not trained on.

    Their recommendations are empty or based on unrelated tracks in the same user bucket.
    """
    rated = filter_rated_rows(read_training_tracks(spark, data_dir))
    return request_reports.find_cold_start_requests(
        _read_liked_requests(spark, data_dir), rated
    )


def get_most_liked_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 tracks liked in the most recommendation requests."""
    return request_reports.rank_liked_tracks(
        _read_liked_requests(spark, data_dir), read_training_tracks(spark, data_dir)
    )


def compute_request_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for each request feature.

    This shows the effect of filling missing features with 0 in requests but the mean in training.
    """
    parsed = api.parse_features(
        read_requests(spark, data_dir, api.PREDICT_GENRE, api.CLUSTER_SONG)
    )
    return request_reports.measure_feature_skew(
        parsed, read_training_tracks(spark, data_dir)
    )


def assign_stored_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid cluster request to the nearest stored centre and add its description."""
    requests = _read_valid_cluster_requests(spark, data_dir).fillna(api.ZERO_FILLS)
    assigned = load_stored_clusterer(spark, data_dir).assign(requests, FEATURES)
    description = describe_cluster(col("cluster_id")).alias("description")
    return assigned.select("request_id", "cluster_id", "squared_distance", description)


def fill_requests_with_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid cluster request's assignment under zero and training-mean imputation."""
    clusterer = load_stored_clusterer(spark, data_dir)
    means = fit_scale(read_training_tracks(spark, data_dir)).means
    imputed = impute_features(
        _read_valid_cluster_requests(spark, data_dir), means
    ).fillna(api.ZERO_FILLS)
    assigned_with_zeros = clusterer.assign(imputed, FEATURES).select(
        *imputed.columns, col("cluster_id").alias("cluster_with_zeros")
    )
    return clusterer.assign(assigned_with_zeros).select(
        "request_id",
        col("filled_count").alias("absent_count"),
        array(*IMPUTED_FEATURES).alias("filled_features"),
        "cluster_with_zeros",
        col("cluster_id").alias("cluster_with_means"),
    )


def _read_liked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.parse_liked(read_requests(spark, data_dir, api.RECOMMEND))


def _read_valid_cluster_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.parse_features(read_requests(spark, data_dir, api.CLUSTER_SONG)).filter(
        api.is_ok()
    )
