"""Plans that prepare training data: parsing, imputation, scaling, label encoding and keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tracklake.models.release import CATALOGUE, write_means
from tracklake.operators import features, interactions, labels, track_reports
from tracklake.operators.catalogue import prepare_tracks
from tracklake.operators.cleaning import validate_popularity
from tracklake.plans.inputs import read_training_tracks, train_and_load_release
from tracklake.schema import FEATURES, IMPUTED_FEATURES
from tracklake.sources.commits import create_version, replace_table
from tracklake.sources.tables import read_table
from tracklake.sources.workspace import new_scratch_path


def parse_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's popularity as a number and classify its usability for training."""
    return validate_popularity(
        read_table(spark, data_dir, "tracks").select("id", "popularity")
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing counts, mean, range and standard deviation for each training feature."""
    return features.profile_features(read_training_tracks(spark, data_dir))


def impute_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing training features with the column means, and save those means.

    Null and NaN count as missing. The saved means allow later data to be imputed the same way.
    """
    imputed, scale = prepare_tracks(read_table(spark, data_dir, "tracks"))
    with create_version(spark, new_scratch_path(spark, "means")) as path:
        write_means(spark, path, scale.means)
    return imputed.select("id", *IMPUTED_FEATURES, "filled_count")


def impute_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features in the deduplicated training rows with the column medians.

    The median is more robust than the mean for skewed features such as instrumentalness.
    """
    tracks = read_training_tracks(spark, data_dir).select("id", *FEATURES)
    imputed = features.impute_features(
        tracks.dropDuplicates(["id"]), features.fit_medians(tracks)
    )
    return imputed.select("id", *IMPUTED_FEATURES, "filled_count")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's imputed feature vector, unscaled and scaled to unit variance.

    Without scaling, tempo and loudness would dominate the distance between tracks.
    """
    imputed, scale = prepare_tracks(read_table(spark, data_dir, "tracks"))
    scaled = features.scale_columns(IMPUTED_FEATURES, scale.deviations)
    return imputed.select(
        "id",
        array(*IMPUTED_FEATURES).alias("features"),
        array(*scaled).alias("scaled_features"),
    )


def build_serving_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue used to look up recommended tracks, and read it back."""
    return train_and_load_release(spark, data_dir, CATALOGUE).catalogue


def genre_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training genres by descending frequency and save the label mapping."""
    label_mapping = labels.index_labels(read_training_tracks(spark, data_dir))
    return replace_table(label_mapping, new_scratch_path(spark, "genre_labels"))


def apply_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's genre with the stored label mapping, then decode it again.

    Null and unseen genres share one extra class, so no rows are dropped and the mapping stays
    consistent with the classifier.
    """
    label_mapping = read_table(spark, data_dir, "genre_labels")
    encoded = labels.encode_labels(read_table(spark, data_dir, "tracks"), label_mapping)
    decoded = labels.decode_labels(encoded, label_mapping)
    return decoded.select("id", "genre", "label_index", "decoded_genre")


def track_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct track id with its hash, item key and user bucket."""
    ids = read_table(spark, data_dir, "tracks").select("track_id").distinct()
    return interactions.with_keys(ids.withColumn("hash_value", F.hash("track_id")))


def item_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item keys shared by different training tracks.

    The recommender treats colliding tracks as a single item and recommends them together.
    """
    return interactions.find_key_collisions(read_training_tracks(spark, data_dir))


def derive_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a user, item and rating from each row with a finite popularity.

    The track data has no listeners, so a bucket of the item key serves as a synthetic user. The
    rating is popularity / 20 plus up to 0.5 of noise.
    """
    ratings = interactions.derive_ratings(read_training_tracks(spark, data_dir))
    interactions.log_ratings_summary(ratings, ratings.count())
    return ratings.select("id", "user_id", "item_id_int", "base_rating", "rating")


def user_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of items per user bucket to show how sparse derived ratings are."""
    return interactions.summarize_bucket_sizes(
        interactions.filter_rated_rows(read_training_tracks(spark, data_dir))
    )


def approx_genre_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each audio feature per genre.

    This shows which features discriminate between genres without sorting the table.
    """
    return track_reports.estimate_quartiles(read_training_tracks(spark, data_dir))


def approx_training_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track, artist and user bucket counts, per genre and overall."""
    return track_reports.estimate_cardinalities(read_training_tracks(spark, data_dir))
