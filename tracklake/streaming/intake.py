"""Consumer job that ingests topic messages into numbered, fixed-size CSV batches.

Each micro-batch is processed in bounded ranges of message IDs. A range is validated once and
committed to a Parquet ``journal`` along with the running totals. The files in ``batches`` are then
written from the journal, so any step can be retried after a failure without losing, duplicating
or renumbering records. Skipped messages are retained in the journal.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tracklake.errors import UnusableInputError
from tracklake.functions.csv_text import tidy_record
from tracklake.operators.frames import write_with_metrics
from tracklake.operators.messages import (
    string_field_types,
    validate_messages,
    is_accepted,
    payload_text,
    with_track_fields,
)
from tracklake.operators.positions import number_rows, with_batch_numbers
from tracklake.schema import TRACK_COLUMNS, to_ddl_schema
from tracklake.sources import storage
from tracklake.sources.commits import CommitStore, staging_folder
from tracklake.sources.csv_folders import write_files
from tracklake.sources.progress import ProgressLog
from tracklake.sources.topics import BrokerTopic, Topic
from tracklake.streaming.runner import (
    MicroBatchHandler,
    StopStream,
    await_termination,
    with_cached_micro_batch,
    start_stream,
)

log = logging.getLogger(__name__)

# Number of records in a training batch.
BATCH_SIZE = 386_588

_STEP_MESSAGES_PER_CORE = 2_000_000

# Number of sampled IDs used to pick a range's upper bound; sizes it to within a few percent.
_SAMPLES_PER_STEP = 400

_LINE_END = "\r\n"
_JOURNAL_TYPES = {
    "message_id": "bigint",
    "topic_partition": "int",
    "topic_offset": "bigint",
    "outcome": "string",
    "batch_no": "bigint",
    "row_no": "bigint",
    "payload": "binary",
}
_JOURNAL_SCHEMA = to_ddl_schema(_JOURNAL_TYPES)


@dataclass(frozen=True)
class IngestionProgress:
    """Cumulative progress as of a journal entry. ``delivery`` is the micro-batch ID."""

    batch_size: int
    accepted: int = 0
    skipped: int = 0
    delivery: int = -1
    last_message_id: int | None = None
    last_record_id: int | None = None

    @property
    def in_full_batches(self) -> int:
        """Number of accepted records that belong to full batches."""
        return self.accepted - self.accepted % self.batch_size

    @property
    def batches(self) -> int:
        """Number of batches, including a partial final batch."""
        return -(-self.accepted // self.batch_size)


def ingest(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = None,
    *,
    full_batches_only: bool = False,
    step_messages: int | None = None,
    progress_log: ProgressLog | None = None,
) -> IngestionProgress:
    """Write the topic's well-formed records to ``batch_folder(folder)`` as ``batch_N.csv``.

    The run ends when the topic is drained or idle, or when ``max_batches`` are full. The final
    batch is written even if it is partial or the run fails. A later run on the same folder
    completes that batch and continues the numbering; given a higher limit, it resumes from the
    first unprocessed message.

    With ``full_batches_only``, a partial batch stays in the journal instead, so files are
    immutable once written. ``step_messages`` is the approximate number of messages per range; the
    default scales with cluster size. ``progress_log`` is updated after each range.
    """
    if batch_size < 1 or (max_batches is not None and max_batches < 1):
        raise UnusableInputError(
            "The batch size and the batch limit must be at least 1"
        )
    range_size = (
        step_messages or _STEP_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    run = _IngestionRun(
        spark, folder, batch_size, max_batches, range_size, progress_log
    )
    try:
        if run.room != 0:
            await_termination(
                _start_consumer(spark, topic, folder, run.take), topic.idle_seconds
            )
    finally:
        if not full_batches_only:
            run.close()
    progress = run.progress
    log.info(
        "%d records in %d batches; %d skipped",
        progress.accepted,
        progress.batches,
        progress.skipped,
    )
    if progress_log:
        progress_log.finish(progress.accepted, progress.last_record_id)
    return progress


def batch_folder(folder: str) -> str:
    """Return the CSV output folder of the ingestion job in ``folder``."""
    return f"{folder}/batches"


def read_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Read every consumed message with its ``outcome``.

    A skipped message has the same ``batch_no`` and ``row_no`` as the next accepted record.
    """
    return _open_journal(spark, folder).read(_JOURNAL_SCHEMA).drop("entry")


def read_stored_records(
    spark: SparkSession, folder: str, fields: Sequence[str] = TRACK_COLUMNS
) -> DataFrame:
    """Read each accepted record's ``message_id``, batch position and ``fields`` as strings."""
    accepted_df = read_journal(spark, folder).filter(is_accepted())
    records = with_track_fields(
        accepted_df, payload_text(), string_field_types(*fields)
    )
    return records.select("message_id", "batch_no", "row_no", *fields)


def summarize_batches(journal_df: DataFrame) -> DataFrame:
    """Return the row count, first and last accepted message ID, and skipped count per batch."""
    record_id = when(is_accepted(), col("message_id"))
    position = struct("batch_no", "row_no")
    last_position = journal_df.filter(is_accepted()).agg(F.max(position)).scalar()
    return (
        journal_df.filter(position <= last_position)
        .groupBy("batch_no")
        .agg(
            count(record_id).alias("row_count"),
            F.min(record_id).alias("first_message_id"),
            F.max(record_id).alias("last_message_id"),
            count_if(~is_accepted()).alias("skipped_count"),
        )
    )


def _start_consumer(
    spark: SparkSession, topic: Topic, folder: str, handler: MicroBatchHandler
) -> StreamingQuery:
    """Stream micro-batches to ``handler`` in a form that allows column and ID range pruning."""

    def process_files(paths_df: DataFrame, delivery: int) -> None:
        handler(topic.read_paths(paths_df), delivery)

    is_live = topic.idle_seconds is not None
    if isinstance(topic, BrokerTopic):
        return start_stream(
            topic.stream(spark),
            folder,
            with_cached_micro_batch(handler),
            keep_running=is_live,
        )
    return start_stream(
        topic.stream_paths(spark), folder, process_files, keep_running=is_live
    )


def _open_journal(spark: SparkSession, folder: str) -> CommitStore:
    return CommitStore(spark, f"{folder}/journal", "entry")


class _IngestionRun:
    """A single consumer run against an output folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_size: int,
        max_batches: int | None,
        step_messages: int,
        progress_log: ProgressLog | None,
    ):
        self.spark = spark
        self.step_messages = step_messages
        self.progress_log = progress_log
        self.batches = batch_folder(folder)
        self.journal = _open_journal(spark, folder)
        self.batch_size = batch_size
        self.limit = None if max_batches is None else max_batches * batch_size

        self.entry = self.journal.latest() or 0
        self.progress = self._progress_after(self.entry)
        if self.progress.batch_size != batch_size:
            raise UnusableInputError(
                f"{folder} holds batches of {self.progress.batch_size} rows"
            )
        if not self.entry and storage.list_names(
            spark, storage.ensure_folder(spark, self.batches)
        ):
            raise UnusableInputError(
                f"{self.batches} holds files that this intake did not write"
            )

        # Number of records written to batch files. An interrupted run may not have written the
        # batches of its last journal entry, but all earlier full batches are complete.
        self.filed = self.progress.accepted
        if not self._is_closed():
            self.filed = self._progress_after(self.entry - 1).in_full_batches
            self._write_batches(self.progress.in_full_batches)

    @property
    def room(self) -> int | None:
        """Remaining capacity in records, or None if there is no limit."""
        return (
            None if self.limit is None else max(self.limit - self.progress.accepted, 0)
        )

    def take(self, messages: DataFrame, delivery: int) -> None:
        """Commit a micro-batch's unprocessed messages and write any CSV batches they complete."""
        if delivery < self.progress.delivery:
            raise UnusableInputError(
                f"The checkpoint is older than {self.journal.folder}"
            )
        is_drained = False
        while not is_drained and self.room != 0:
            pending_df = messages
            message_id = col("message_id")
            if (
                delivery == self.progress.delivery
                and self.progress.last_message_id is not None
            ):
                pending_df = messages.filter(message_id > self.progress.last_message_id)
            end_id = self._end_of_range(pending_df.select(message_id))
            is_drained = end_id is None
            self._add_entry(
                pending_df if is_drained else pending_df.filter(message_id <= end_id),
                delivery,
            )
            self._write_batches(self.progress.in_full_batches)
            log.info("Processed %d records", self.progress.accepted)
        if self.room == 0:
            # The checkpoint must not advance past messages left unprocessed by the limit.
            log.info("All %d batches are full; stopping", self.progress.batches)
            raise StopStream

    def close(self) -> None:
        """Flush the partial final batch and mark the journal as fully written to batch files."""
        self._write_batches(self.progress.accepted)
        if not self._is_closed():
            storage.write_json(
                self.spark, f"{self.journal.path(self.entry)}/_closed", True
            )

    def _end_of_range(self, ids: DataFrame) -> int | None:
        """Return the next range's inclusive upper bound, or None if it covers all ``ids``."""
        range_size = self.step_messages
        if self.room is not None:
            range_size = min(range_size, self.room + self.room // 4 + _SAMPLES_PER_STEP)
        sample_size = min(range_size, _SAMPLES_PER_STEP)
        samples = (
            ids.sample(sample_size / range_size, seed=self.entry)
            .sort("message_id")
            .take(sample_size)
        )
        return samples[-1].message_id if len(samples) == sample_size else None

    def _add_entry(self, messages: DataFrame, delivery: int) -> None:
        """Validate and commit a range, staging it first because numbering reads it repeatedly."""
        prev_progress = self.progress
        validated_df = validate_messages(messages)
        with staging_folder(self.spark, self.journal.folder) as staging:
            path = f"{staging}/checked"
            metrics = write_with_metrics(
                validated_df, lambda df: df.write.parquet(path), n=count("*")
            )
            self._commit(
                self.spark.read.schema(validated_df.schema).parquet(path),
                metrics["n"],
                delivery,
            )
        if self.progress_log:
            records = self.journal.read(_JOURNAL_SCHEMA, [self.entry]).filter(
                is_accepted()
            )
            record_number = (col("batch_no") - 1) * self.batch_size + col("row_no")
            numbered_df = records.select(
                record_number.alias("record_count"), "message_id"
            )
            self.progress_log.advance(
                prev_progress.accepted, self.progress.accepted, numbered_df
            )

    def _commit(self, validated_df: DataFrame, row_count: int, delivery: int) -> None:
        prev_progress = self.progress
        message_id = col("message_id")
        increment = is_accepted().cast("int")
        numbered = number_rows(
            validated_df,
            message_id,
            width=increment,
            limit=self.room,
            row_count=row_count,
        )
        positioned_df = numbered.rows.withColumn(
            "position", col("position") + prev_progress.accepted
        )
        with self.journal.add(self.entry + 1) as path:
            metrics = write_with_metrics(
                with_batch_numbers(positioned_df, self.batch_size).select(
                    *_JOURNAL_TYPES
                ),
                lambda df: df.write.parquet(path),
                skipped=count_if(~is_accepted()),
                last=F.max(message_id),
                last_record=F.max(when(is_accepted(), message_id)),
            )
            prev_message_id = (
                prev_progress.last_message_id
                if delivery == prev_progress.delivery
                else None
            )
            new_progress = IngestionProgress(
                self.batch_size,
                accepted=prev_progress.accepted + numbered.total,
                skipped=prev_progress.skipped + (metrics["skipped"] or 0),
                delivery=delivery,
                last_message_id=(
                    prev_message_id if metrics["last"] is None else metrics["last"]
                ),
                last_record_id=(
                    metrics["last_record"]
                    if numbered.total
                    else prev_progress.last_record_id
                ),
            )
            storage.write_json(
                self.spark, f"{path}/_progress.json", asdict(new_progress)
            )
        self.entry, self.progress = self.entry + 1, new_progress

    def _write_batches(self, record_count: int) -> None:
        """Write pending batch files up to ``record_count`` total records, one task per batch."""
        if record_count <= self.filed:
            return
        completed_batches = self.filed // self.batch_size
        last_batch = -(-record_count // self.batch_size)
        first_entry = self.entry
        while (
            self._progress_after(first_entry - 1).accepted
            > completed_batches * self.batch_size
        ):
            first_entry -= 1
        journal_df = self.journal.read(
            _JOURNAL_SCHEMA, range(first_entry, self.entry + 1)
        )

        header = when(col("row_no") == 1, ",".join(TRACK_COLUMNS))
        lines = journal_df.filter(
            is_accepted() & col("batch_no").between(completed_batches + 1, last_batch)
        ).select(
            col("batch_no").cast("int"),
            concat(lit("batch_"), "batch_no", lit(".csv")).alias("file_name"),
            col("row_no").alias("line_no"),
            concat_ws(_LINE_END, header, tidy_record(payload_text())).alias("line"),
        )
        partitioned_df = lines.repartitionById(
            last_batch - completed_batches, "batch_no"
        )
        write_files(partitioned_df, self.batches, line_end=_LINE_END, replace=True)
        self.filed = record_count

    def _progress_after(self, entry: int) -> IngestionProgress:
        if not entry:
            return IngestionProgress(self.batch_size)
        path = f"{self.journal.path(entry)}/_progress.json"
        return IngestionProgress(**storage.read_json(self.spark, path))

    def _is_closed(self) -> bool:
        marker = f"{self.journal.path(self.entry)}/_closed"
        return not self.entry or storage.exists(self.spark, marker)
