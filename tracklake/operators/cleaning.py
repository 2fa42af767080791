"""Validate and filter tracks for training based on their raw popularity string."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tracklake.functions.numbers import is_finite, is_number, parse_double


def filter_training_rows(tracks: DataFrame) -> DataFrame:
    """Keep rows with a numeric popularity, finite or not, and add ``popularity_numeric``."""
    popularity = col("popularity")
    numeric_df = tracks.filter(is_number(popularity))
    return numeric_df.withColumn("popularity_numeric", popularity.try_cast("double"))


def validate_popularity(tracks: DataFrame) -> DataFrame:
    """Add ``popularity_numeric`` and a ``verdict``: ``dropped``, ``non_finite`` or ``usable``.

    Non-finite rows are used by the catalogue, classifier and clusterer, but produce no rating.
    """
    popularity = col("popularity_numeric")
    verdict = when(popularity.isNull(), "dropped").when(is_finite(popularity), "usable")
    parsed_df = tracks.withColumn("popularity_numeric", parse_double(col("popularity")))
    return parsed_df.withColumn("verdict", verdict.otherwise("non_finite"))
