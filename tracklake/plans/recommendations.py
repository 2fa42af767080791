"""Plans for listener ratings and for recommendations from the stored user and item factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, min_by

from tracklake.jobs.answers import answer_listeners
from tracklake.models.recommender import REG_PARAM, RANK, Recommender
from tracklake.operators import recommendations
from tracklake.operators import requests as api
from tracklake.operators.catalogue import lookup_catalogue_details, prepare_tracks
from tracklake.operators.features import scale_columns
from tracklake.operators.fold_in import fold_in
from tracklake.operators.interactions import (
    get_latest_ratings,
    filter_unknown_listeners,
)
from tracklake.operators.neighbours import approximate_top_k, find_nearest_neighbours
from tracklake.operators.top_k import top_k
from tracklake.plans.inputs import (
    read_training_tracks,
    read_requests,
    load_stored_factors,
)
from tracklake.schema import DETAIL_COLUMNS, IMPUTED_FEATURES
from tracklake.sources.commits import replace_table
from tracklake.sources.tables import read_table
from tracklake.sources.workspace import materialize, new_scratch_path


def latest_listener_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest finite rating and the rating count per listener and track.

    Ratings are ordered by event time rather than log order, so a late-arriving row never replaces
    a newer rating. An invalid rating never masks an earlier valid one.
    """
    ratings = get_latest_ratings(_read_rating_log(spark, data_dir), with_count=True)
    return ratings.select("user_id", "track_id", "rating", "rated_at", "rating_count")


def top_tracks_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks for each listener with at least one rating and stored factors."""
    return Recommender(*load_stored_factors(spark, data_dir)).recommend(
        _read_rating_log(spark, data_dir)
    )


def top_unrated_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten catalogue tracks that each listener has not rated.

    Rated tracks are excluded before top-k selection, so active listeners still get a full list.
    """
    users, items = load_stored_factors(spark, data_dir)
    catalogue_ids = read_training_tracks(spark, data_dir).select("track_id").distinct()
    candidates = materialize(items.join(catalogue_ids, "track_id", "left_semi"))
    return top_k(users, candidates, excluded=_read_rating_log(spark, data_dir))


def approx_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's approximate top ten tracks by probing a few candidate lists."""
    return approximate_top_k(*load_stored_factors(spark, data_dir))


def similar_sounding_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each catalogue track's ten approximate nearest neighbours by scaled audio features.

    No ratings are required. Duplicate tracks use the features of the row with the lowest id.
    """
    imputed, scale = prepare_tracks(read_table(spark, data_dir, "tracks"))
    vector = min_by(array(*scale_columns(IMPUTED_FEATURES, scale.deviations)), "id")
    tracks = (
        imputed.dropna(subset="track_id")
        .groupBy("track_id")
        .agg(vector.alias("features"))
    )
    return find_nearest_neighbours(materialize(tracks), "similar_track_id")


def recommend_from_liked_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten tracks that score highest against each request's first liked track.

    Scoring bypasses user buckets, so unrelated tracks do not influence the result.
    """
    parsed = api.parse_liked(read_requests(spark, data_dir, api.RECOMMEND))
    liked = materialize(parsed.filter(api.is_ok()).select("request_id", "first_liked"))
    similar = recommendations.find_similar_tracks(
        liked, read_table(spark, data_dir, "item_factors")
    )
    return similar.select("request_id", "rank", "track_id", "score")


def recommend_from_all_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new tracks per request based on all its liked tracks, not just the first."""
    liked = api.parse_liked(read_requests(spark, data_dir, api.RECOMMEND)).filter(
        api.is_ok()
    )
    items = read_table(spark, data_dir, "item_factors")
    return recommendations.recommend_for_liked_lists(liked, items, RANK)


def recommendation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top ten with catalogue details, and save a JSON response for each."""
    users, items = load_stored_factors(spark, data_dir)
    ranked = materialize(top_k(users, items))
    details = materialize(
        lookup_catalogue_details(
            ranked, read_training_tracks(spark, data_dir), "track_id"
        )
    )
    replace_table(
        answer_listeners(users, ranked, details), new_scratch_path(spark, "responses")
    )
    return ranked.join(details, "track_id").select(
        "user_id", "rank", "score", *DETAIL_COLUMNS
    )


def cold_start_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating history of each listener without stored factors."""
    rating_log = _read_rating_log(spark, data_dir)
    return recommendations.describe_cold_start_listeners(
        rating_log, *load_stored_factors(spark, data_dir)
    )


def fold_in_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit factors for each cold-start listener from their ratings of known tracks.

    Item factors stay fixed, so new listeners can be served without retraining.
    """
    users, items = load_stored_factors(spark, data_dir)
    ratings = get_latest_ratings(
        filter_unknown_listeners(_read_rating_log(spark, data_dir), users)
    )
    return fold_in(ratings, items, RANK, REG_PARAM)


def recommend_to_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated tracks to each cold-start listener using folded-in factors."""
    vectors = materialize(
        fold_in_new_listeners(spark, data_dir).select("user_id", "features")
    )
    users, items = load_stored_factors(spark, data_dir)
    return top_k(
        vectors,
        items,
        excluded=filter_unknown_listeners(_read_rating_log(spark, data_dir), users),
    )


def evaluate_stored_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored recommender's RMSE and hit count on liked tracks for each listener."""
    ratings = get_latest_ratings(_read_rating_log(spark, data_dir))
    return recommendations.evaluate_per_listener(
        ratings, *load_stored_factors(spark, data_dir)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and at what rank, each track is recommended."""
    return recommendations.measure_exposure(*load_stored_factors(spark, data_dir))


def _read_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listener_ratings")
