"""Validate a folder of batch files before training."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.audits import audit_files
from tracklake.operators.frames import create_small_dataframe
from tracklake.sources import storage
from tracklake.sources.csv_folders import read_records


def audit_batch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-hidden file, with the output schema of :func:`audit_files`.

    File names come from the folder listing because a scan skips empty files.
    """
    file_names = storage.list_names(
        spark, storage.require_path(spark, folder, "the batch folder")
    )
    rows = [[name] for name in file_names if not name.startswith(("_", "."))]
    return audit_files(
        create_small_dataframe(spark, rows, "file_name string"),
        read_records(spark, folder),
    )
