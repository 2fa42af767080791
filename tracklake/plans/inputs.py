"""Shared plan inputs derived from the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2

from tracklake.errors import MissingInputError
from tracklake.jobs.train import train
from tracklake.models.clusterer import Clusterer
from tracklake.models.recommender import Recommender
from tracklake.models.release import ALL_PARTS, Release, load_release
from tracklake.models.table_forest import TableForest
from tracklake.operators.audits import is_batch_file
from tracklake.operators.cleaning import filter_training_rows
from tracklake.operators.positions import number_rows, file_row_position, split_evenly
from tracklake.operators.requests import deduplicate_requests
from tracklake.sources.commits import replace_table
from tracklake.sources.csv_folders import unpack_files
from tracklake.sources.tables import read_table
from tracklake.sources.workspace import new_scratch_path


def read_training_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the track table that are eligible for training."""
    return filter_training_rows(read_table(spark, data_dir, "tracks"))


def build_three_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the track table as three equal-sized batches in source order and return them."""
    tracks = read_table(spark, data_dir, "tracks").withColumn(
        "place", file_row_position()
    )
    numbered = number_rows(tracks, col("id"), spread_ties_by=col("place"))
    batches = split_evenly(numbered, 3).drop("place")
    return replace_table(batches, new_scratch_path(spark, "batches"), "batch_no")


def read_requests(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    """Read the deduplicated request log, optionally filtered to the given endpoints."""
    return deduplicate_requests(read_table(spark, data_dir, "api_requests"), *endpoints)


def create_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the export files to a new folder and return its path.

    File names are hashed so that readers do not treat any file as hidden or compressed.
    """
    hashed_name = concat(sha2("file_name", 256), lit(".csv"))
    files = read_table(spark, data_dir, "export_files").withColumn(
        "file_name", hashed_name
    )
    return unpack_files(files, new_scratch_path(spark, "exports"))


def read_training_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training batch files, excluding files that do not match the batch name pattern."""
    return read_table(spark, data_dir, "batch_files").filter(
        is_batch_file(col("file_name"))
    )


def create_batch_file_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the training batch files to a new folder and return its path."""
    return unpack_files(
        read_training_batch_files(spark, data_dir), new_scratch_path(spark, "batches")
    )


def load_stored_clusterer(spark: SparkSession, data_dir: str) -> Clusterer:
    """Load the clusterer from the ``cluster_centres`` table."""
    return Clusterer.from_table(read_table(spark, data_dir, "cluster_centres"))


def load_stored_factors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the user and item factors of the stored recommender."""
    return read_table(spark, data_dir, "user_factors"), read_table(
        spark, data_dir, "item_factors"
    )


def stored_release(spark: SparkSession, data_dir: str, name: str) -> Release:
    """Load the three models for ``name`` from the release tables, raising if any is missing."""

    def read_release_part(part: str) -> DataFrame:
        df = read_table(spark, data_dir, f"release_{part}").filter(
            col("release_name") == name
        )
        if df.isEmpty():
            raise MissingInputError(f"Release {name!r} has no {part.replace('_', ' ')}")
        return df.drop("row_id", "release_name")

    return Release(
        version=0,
        recommender=Recommender(
            read_release_part("user_factors"), read_release_part("item_factors")
        ),
        classifier=TableForest.from_tables(
            read_release_part("genre_trees"), read_release_part("genre_labels")
        ),
        clusterer=Clusterer.from_table(read_release_part("centres")),
    )


def train_and_save_models(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Train the given release parts (default: all) on the track table; return the model folder."""
    folder = new_scratch_path(spark, "models")
    train(read_table(spark, data_dir, "tracks"), folder, parts or ALL_PARTS)
    return folder


def train_and_load_release(spark: SparkSession, data_dir: str, *parts: str) -> Release:
    """Train the given release parts on the track table, then save and reload them."""
    return load_release(spark, train_and_save_models(spark, data_dir, *parts), parts)
