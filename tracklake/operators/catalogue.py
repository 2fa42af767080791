"""The catalogue of cleaned, imputed and keyed tracks used for model training and serving."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tracklake.functions.keys import item_key
from tracklake.operators.cleaning import filter_training_rows
from tracklake.operators.features import FeatureScale, impute_features, fit_scale
from tracklake.operators.frames import skew_join
from tracklake.schema import DETAIL_COLUMNS, IMPUTED_FEATURES, to_ddl_schema

CATALOGUE_TYPES = {
    "artist_name": "string",
    "track_name": "string",
    "track_id": "string",
    "item_id_int": "int",
    "genre": "string",
    "popularity_numeric": "double",
    **dict.fromkeys(IMPUTED_FEATURES, "double"),
}
CATALOGUE_SCHEMA = to_ddl_schema(CATALOGUE_TYPES)


def prepare_tracks(tracks: DataFrame) -> tuple[DataFrame, FeatureScale]:
    """Return the training rows with mean-imputed features, and the fitted statistics."""
    training_df = filter_training_rows(tracks)
    scale = fit_scale(training_df)
    return impute_features(training_df, scale.means), scale


def build_catalogue(
    training_df: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Build the catalogue, with one row per training row."""
    keyed_df = impute_features(training_df, fill_values).withColumn(
        "item_id_int", item_key(col("track_id"))
    )
    return keyed_df.select(*CATALOGUE_TYPES)


def lookup_catalogue_details(
    recommendations: DataFrame,
    catalogue: DataFrame,
    key: str,
    *,
    few_keys: bool = False
) -> DataFrame:
    """Return the distinct catalogue details for each ``key`` in ``recommendations``.

    A track with two different entries yields two rows; an unmatched track yields none. Set
    ``few_keys`` to broadcast a small key set and avoid shuffling the rest of the catalogue.
    """
    entries = catalogue.select(*dict.fromkeys((key, *DETAIL_COLUMNS)))
    keys = recommendations.select(key).distinct()
    if few_keys:
        return entries.join(broadcast(keys), key, "left_semi").distinct()
    return skew_join(entries, keys, key, "left_semi").distinct()
