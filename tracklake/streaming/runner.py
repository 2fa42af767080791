"""Helpers to start and stop streaming queries and write each micro-batch exactly once.

Each streaming job owns one folder. Its offsets and state are stored in the ``checkpoint``
subfolder, next to its output, so rerunning the job on the same folder resumes where it stopped.
"""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracklake.sources.commits import CommitStore

MicroBatchHandler = Callable[[DataFrame, int], None]

# For unbounded per-key state: store it on disk in RocksDB and checkpoint only the changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark lists a micro-batch's files with one task per file.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StopStream(Exception):
    """Raised by a handler to stop its query without error. A restart replays the micro-batch."""


def start_stream(
    stream_df: DataFrame,
    folder: str,
    handler: MicroBatchHandler,
    *,
    output_mode: str = "update",
    keep_running: bool = False,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ID.

    By default a micro-batch contains only new or updated rows. Unless ``keep_running`` is set, the
    query stops after processing all input that was available when it started.
    """
    query_future: Future[StreamingQuery] = Future()

    def handle_or_stop(df: DataFrame, micro_batch_id: int) -> None:
        try:
            handler(df, micro_batch_id)
        except StopStream:
            # stop() interrupts the current thread, so the micro-batch is never committed.
            query_future.result().stop()
            raise

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(handle_or_stop)
    )
    if not keep_running:
        writer = writer.trigger(availableNow=True)
    spark = stream_df.sparkSession
    settings = {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    with _apply_default_settings(
        spark, settings | _LARGE_STATE_SETTINGS if large_state else settings
    ):
        query_future.set_result(writer.start())
    return query_future.result()


def await_termination(query: StreamingQuery, idle_seconds: float | None = None) -> None:
    """Wait for ``query`` to terminate, or stop it after ``idle_seconds`` without new input."""
    try:
        if idle_seconds is None:
            query.awaitTermination()
            return
        last_offsets, idle_since = None, time.monotonic()
        while not query.awaitTermination(min(1.0, idle_seconds)):
            progress = query.lastProgress
            offsets = progress and [source.endOffset for source in progress.sources]
            if (
                not progress
                or offsets != last_offsets
                or query.status["isDataAvailable"]
            ):
                last_offsets, idle_since = offsets, time.monotonic()
            elif time.monotonic() - idle_since >= idle_seconds:
                return
    finally:
        query.stop()


def open_micro_batch_table(
    spark: SparkSession, folder: str, table_name: str = "rows"
) -> CommitStore:
    """Open a Parquet table under the job's folder, with one subfolder per micro-batch."""
    return CommitStore(spark, f"{folder}/{table_name}", "delivery")


def make_idempotent_writer(
    table: CommitStore, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> MicroBatchHandler:
    """Return a handler that appends each transformed micro-batch to ``table`` exactly once."""

    def write_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        if table.has(micro_batch_id):
            # A replayed micro-batch must still be consumed, or the state store would miss it.
            df.write.format("noop").mode("append").save()
            return
        with table.add(micro_batch_id) as path:
            transform(df).write.parquet(path)

    return write_micro_batch


def with_cached_micro_batch(handler: MicroBatchHandler) -> MicroBatchHandler:
    """Wrap ``handler`` to cache each micro-batch. Blocks lost with an executor are refetched."""

    def handle_cached(df: DataFrame, micro_batch_id: int) -> None:
        try:
            handler(df.persist(), micro_batch_id)
        finally:
            df.unpersist()

    return handle_cached


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` unset in the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
