"""Producer job that publishes each record of the CSV exports as a message on the track topic."""

import logging
import math
import time
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, count, count_if, pmod, xxhash64

from tracklake.errors import MissingInputError
from tracklake.operators.frames import write_with_metrics
from tracklake.operators.messages import encode_records, payload_size
from tracklake.sources import storage
from tracklake.sources.csv_folders import WHOLE_FILE_BYTES, read_records
from tracklake.sources.progress import ProgressLog
from tracklake.sources.topics import Topic

log = logging.getLogger(__name__)

_STEP_BYTES_PER_CORE = 512 * 2**20


def publish_exports(
    spark: SparkSession,
    input_path: str,
    topic: Topic,
    *,
    step_bytes: int | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    progress_log: ProgressLog | None = None,
) -> int:
    """Publish the records of a CSV file or folder, excluding headers, and return the number sent.

    Record order is preserved within each file, and validation is left to the consumer. Whole files
    are sent in steps of about ``step_bytes``, which by default scales with cluster parallelism.
    After each step, ``progress_log`` is updated with the running count of non-empty messages.
    """
    start_time = time.monotonic()
    if not spark.read.text(
        storage.require_path(spark, input_path, "the track exports")
    ).inputFiles():
        raise MissingInputError(f"There are no track exports in {input_path}")
    step_bytes = (
        step_bytes or _STEP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    num_steps = max(1, math.ceil(storage.size_in_bytes(spark, input_path) / step_bytes))

    num_sent = num_non_empty = 0
    for step in range(num_steps):
        file_filter = partial(_is_in_step, step, num_steps)
        records = read_records(
            spark, input_path, "*", whole_file_bytes, chosen=file_filter, in_order=True
        )
        metrics = write_with_metrics(
            encode_records(records.filter(col("record_no") > 0)),
            topic.send,
            sent=count("*"),
            filled=count_if(payload_size() > 0),
        )
        if progress_log:
            progress_log.advance(num_non_empty, num_non_empty + metrics["filled"])
        num_sent = num_sent + metrics["sent"]
        num_non_empty = num_non_empty + metrics["filled"]
        log.info(
            "Sent %d records, %.0f per second",
            num_sent,
            num_sent / (time.monotonic() - start_time),
        )
    if progress_log:
        progress_log.finish(num_non_empty)
    return num_sent


def _is_in_step(step: int, num_steps: int, file_name: Column) -> Column:
    return pmod(xxhash64(file_name), num_steps) == step
