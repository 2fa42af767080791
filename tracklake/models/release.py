"""Versioned releases: the models and catalogue from one training run, published together.

A model folder holds one ``version=N`` subfolder per release; the highest version is current.
Each part of a release is stored in a subfolder named after it.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracklake.models.classifier import GenreClassifier
from tracklake.models.clusterer import Clusterer
from tracklake.models.recommender import ITEM_RATINGS_SCHEMA, Recommender
from tracklake.models.table_forest import TableForest
from tracklake.operators.catalogue import CATALOGUE_SCHEMA
from tracklake.session import run_concurrently
from tracklake.sources import storage
from tracklake.sources.commits import get_current_version, create_version

RECOMMENDER, CLASSIFIER, CLUSTERER = MODELS = ("recommender", "classifier", "clusterer")
CATALOGUE = "catalogue"
MEANS = "means"
TRACK_LISTS = "track_lists"
FITTED_PARTS = (*MODELS, CATALOGUE, MEANS)
ALL_PARTS = (*FITTED_PARTS, TRACK_LISTS)

# Stored with the recommender because its ratings include random noise and cannot be recomputed.
RATINGS = "ratings"

_TRACK_LISTS_SCHEMA = (
    "user_id int, item_ids array<int>, scores array<double>, track_ids array<string>, "
    "response string"
)


@dataclass(frozen=True)
class Release:
    """A loaded release. Parts that were not requested are None.

    ``track_lists`` holds precomputed responses for all user buckets, ready for serving.
    """

    version: int
    recommender: Recommender | None = None
    classifier: GenreClassifier | TableForest | None = None
    clusterer: Clusterer | None = None
    catalogue: DataFrame | None = None
    means: dict[str, float] | None = None
    ratings: DataFrame | None = None
    track_lists: DataFrame | None = None


def load_release(
    spark: SparkSession, folder: str, parts: Collection[str] = ALL_PARTS
) -> Release:
    """Load the given parts of the current release in ``folder``; raise if any is missing."""
    version, path = get_current_version(spark, folder, "a trained release")
    paths = {
        part: storage.require_path(spark, f"{path}/{part}", f"the saved {part}")
        for part in parts
    }
    loaded = run_concurrently(
        spark, (partial(_READERS[part], spark, paths[part]) for part in paths)
    )
    return Release(version, **dict(zip(paths, loaded, strict=True)))


def save_model(
    spark: SparkSession, model: Recommender | GenreClassifier | Clusterer, folder: str
) -> str:
    """Save a single model as a new version in its dedicated ``folder`` and return its path."""
    with create_version(spark, folder) as path:
        model.write(spark, path)
    return get_current_version(spark, folder, "the saved model")[1]


def write_means(spark: SparkSession, path: str, means: dict[str, float]) -> None:
    """Write the training means so that new data can be imputed with the same values."""
    storage.write_json(spark, f"{path}/means.json", means)


def read_means(spark: SparkSession, path: str) -> dict[str, float]:
    """Read the imputation means stored at ``path``."""
    return storage.read_json(spark, f"{path}/means.json")


def _read_table(schema: str, spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


_READERS = {
    RECOMMENDER: Recommender.read,
    CLASSIFIER: GenreClassifier.read,
    CLUSTERER: Clusterer.read,
    CATALOGUE: partial(_read_table, CATALOGUE_SCHEMA),
    MEANS: read_means,
    TRACK_LISTS: partial(_read_table, _TRACK_LISTS_SCHEMA),
    RATINGS: partial(_read_table, ITEM_RATINGS_SCHEMA),
}
