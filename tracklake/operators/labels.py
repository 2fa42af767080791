"""Label encoding for string columns such as genre."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    nullifzero,
    when,
)

from tracklake.functions.arrays import constant_array
from tracklake.operators.positions import number_rows
from tracklake.sources.workspace import materialize

# Label that the service returns for the class of null and unseen genres.
UNKNOWN_GENRE = "unknown_genre_label"


def index_labels(df: DataFrame, column: str = "genre") -> DataFrame:
    """Assign a zero-based ``label_index`` by descending ``track_count``, then label; null last."""
    counts = materialize(df.groupBy(column).agg(count("*").alias("track_count")))
    sort_key = when(col(column).isNull(), 0).otherwise(-col("track_count"))
    indexed_df = number_rows(counts, sort_key, then_by=col(column)).rows
    return indexed_df.select(
        col("position").cast("int").alias("label_index"), *counts.columns
    )


def encode_labels(
    df: DataFrame, labels_df: DataFrame, column: str = "genre"
) -> DataFrame:
    """Add ``label_index``. Null and unseen values get the index after the last in ``labels_df``."""
    unknown_index = labels_df.agg(count("*")).scalar()
    joined_df = df.join(labels_df.select(column, "label_index"), column, "left")
    return joined_df.withColumn("label_index", coalesce("label_index", unknown_index))


def decode_labels(
    df: DataFrame, labels_df: DataFrame, column: str = "genre"
) -> DataFrame:
    """Add ``decoded_<column>`` by looking up ``label_index``, defaulting to ``UNKNOWN_GENRE``."""
    decoded_col = f"decoded_{column}"
    lookup_df = labels_df.select("label_index", col(column).alias(decoded_col))
    return df.join(lookup_df, "label_index", "left").fillna(
        {decoded_col: UNKNOWN_GENRE}
    )


def label_to_index(labels: Sequence[str], value: Column) -> Column:
    """Return the index of ``value`` in a model's ``labels``, or ``len(labels)`` if not found."""
    position = nullifzero(array_position(constant_array(labels, "string"), value))
    return coalesce(position - 1, lit(len(labels)))


def index_to_label(labels: Sequence[str], index: Column) -> Column:
    """Return the model's label at ``index``, or ``UNKNOWN_GENRE`` if there is none."""
    return coalesce(get(constant_array(labels, "string"), index), lit(UNKNOWN_GENRE))
