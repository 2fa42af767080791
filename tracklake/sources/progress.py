"""An append-only table of job progress that can be queried while jobs are running."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracklake.schema import to_ddl_schema
from tracklake.sources import storage

log = logging.getLogger(__name__)

REPORT_INTERVAL_RECORDS = 10_000

_PROGRESS_TYPES = {
    "job": "string",
    "kind": "string",
    "record_count": "bigint",
    "message_id": "bigint",
    "elapsed_seconds": "double",
    "records_per_second": "double",
}


class ProgressLog:
    """Progress log for one run of ``job``, with elapsed time measured from its creation.

    Writes a ``progress`` entry every ``report_interval`` records and a ``final`` one on completion.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: str,
        report_interval: int = REPORT_INTERVAL_RECORDS,
    ):
        self.spark = spark
        self.job = job
        self.every = report_interval
        self.path = f"{folder}/job={job}"
        self.started = time.monotonic()

    def advance(
        self, previous_count: int, current_count: int, records: DataFrame | None = None
    ) -> None:
        """Log each reporting milestone reached between ``previous_count`` and ``current_count``.

        ``records`` optionally supplies ``record_count`` and ``message_id`` for that range.
        """
        milestones = range(
            previous_count - previous_count % self.every + self.every,
            current_count + 1,
            self.every,
        )
        if milestones:
            counts_df = self._counted(milestones, None) if records is None else records
            self._append(
                "progress",
                counts_df.filter(col("record_count") % self.every == 0),
                current_count,
            )

    def finish(self, total: int, message_id: int | None = None) -> None:
        """Log the final record count once the job's output is complete."""
        self._append("final", self._counted(range(total, total + 1), message_id), total)

    def _counted(self, counts: range, message_id: int | None) -> DataFrame:
        counts_df = self.spark.range(counts.start, counts.stop, counts.step, 1).toDF(
            "record_count"
        )
        return counts_df.withColumn("message_id", lit(message_id).cast("bigint"))

    def _append(self, kind: str, entries: DataFrame, total: int) -> None:
        elapsed_seconds = time.monotonic() - self.started
        rate = col("record_count") / elapsed_seconds
        new_columns = {
            "kind": lit(kind),
            "elapsed_seconds": lit(elapsed_seconds),
            "records_per_second": rate,
        }
        entries.withColumns(new_columns).write.mode("append").parquet(self.path)
        log.info(
            "%s: %d records, %.0f per second", self.job, total, total / elapsed_seconds
        )


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Read the progress entries that all jobs have logged in ``folder`` so far."""
    entries = spark.read.schema(to_ddl_schema(_PROGRESS_TYPES)).parquet(
        storage.ensure_folder(spark, folder)
    )
    return entries.select(*_PROGRESS_TYPES)
