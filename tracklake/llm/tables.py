"""Read corpus tables and split documents into training and holdout sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tracklake.sources import storage
from tracklake.sources.tables import table_path

# Column types the operators expect. An all-null column may be stored with a different type.
_COLUMN_TYPES = {
    "doc_id": "bigint",
    "vec_id": "bigint",
    "text": "string",
    "source": "string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of table ``name``, casting known columns to their expected types."""
    path = storage.require_path(spark, table_path(data_dir, name), f"the table {name}")
    df = spark.read.parquet(path)
    to_cast = _COLUMN_TYPES.keys() & df.columns
    return df.withColumns(
        {column: col(column).cast(_COLUMN_TYPES[column]) for column in to_cast}
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold excluded from all training. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def read_training_labels(
    spark: SparkSession, data_dir: str, num_folds: int
) -> DataFrame:
    """Read the labels of documents that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(num_folds))
