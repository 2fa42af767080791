"""Intermediate results in the folder that all executors share, ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tracklake.errors import MissingInputError
from tracklake.session import is_local


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it on the SparkContext if needed.

    Only a local session may leave it unconfigured, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise MissingInputError(
                "Set spark.checkpoint.dir to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="tracklake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    app_id = spark.sparkContext.applicationId
    return f"{ensure_checkpoint_folder(spark)}/tracklake-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
