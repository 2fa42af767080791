"""Score tracks with the models of a release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklake.functions.keys import user_bucket
from tracklake.models.release import FITTED_PARTS, Release, load_release
from tracklake.operators.frames import repartition_small_scan
from tracklake.sources.commits import replace_table


def label_tracks(imputed_tracks: DataFrame, release: Release) -> DataFrame:
    """Add ``predicted_genre`` and ``cluster_id`` to a batch or stream of imputed tracks."""
    scored = release.clusterer.assign(release.classifier.predict(imputed_tracks))
    return scored.select(
        *imputed_tracks.columns, "predicted_genre", col("cluster_id").cast("int")
    )


def score_catalogue(
    spark: SparkSession, model_folder: str, output_folder: str
) -> DataFrame:
    """Score the current release's catalogue with its three models, and store it as a table."""
    release = load_release(spark, model_folder, FITTED_PARTS)
    labelled = label_tracks(repartition_small_scan(release.catalogue), release)
    with_user_id = labelled.withColumn("user_id", user_bucket(col("item_id_int")))
    scored = release.recommender.predict(with_user_id).select(
        "track_id",
        "genre",
        "popularity_numeric",
        col("item_features").isNotNull().alias("has_factors"),
        col("prediction").alias("predicted_rating"),
        "predicted_genre",
        "cluster_id",
    )
    return replace_table(scored, output_folder)
