"""Plans that ingest CSV exports into batch files through the topic and report on each stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklake.jobs.publish import publish_exports
from tracklake.operators import audits, messages
from tracklake.operators.cleaning import filter_training_rows
from tracklake.operators.frames import repartition_small_scan
from tracklake.operators.records import records_of_files
from tracklake.operators.track_reports import measure_drift
from tracklake.plans.inputs import (
    create_batch_file_folder,
    read_training_batch_files,
    create_export_folder,
    build_three_batches,
)
from tracklake.schema import MESSAGE_POSITION_COLUMNS, TRACK_COLUMNS
from tracklake.sources import storage
from tracklake.sources.commits import replace_table
from tracklake.sources.csv_folders import read_batch_files, tracks_of_records
from tracklake.sources.progress import (
    REPORT_INTERVAL_RECORDS,
    ProgressLog,
    read_progress,
)
from tracklake.sources.tables import read_table, table_path
from tracklake.sources.topics import FolderTopic
from tracklake.sources.workspace import new_scratch_path
from tracklake.streaming.intake import (
    ingest,
    read_journal,
    read_stored_records,
    summarize_batches,
)

SMALL_BATCH_SIZE = 1_000
CAPPED_BATCHES = 3

_PROGRESS_STEPS = 3


def publish_exports_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every export record and return the topic's non-empty messages.

    Headers are skipped. Records are published with minimal quoting regardless of field count,
    leaving validation to the consumer.
    """
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish_exports(spark, create_export_folder(spark, data_dir), topic)
    published = topic.read(spark).select(
        messages.payload_text().alias("message"),
        messages.payload_size().alias("byte_count"),
    )
    return published.filter(col("byte_count") > 0)


def ingest_topic_to_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic into CSV batches and return each record's position and fields.

    Messages are processed in arrival order. Those that are not UTF-8 or do not have exactly 20
    fields are skipped and do not count towards the batch size. Duplicates are kept, and the last
    batch may be partial.
    """
    folder = new_scratch_path(spark, "intake")
    ingest(spark, _open_message_topic(data_dir), folder)
    return read_stored_records(spark, folder)


def ingest_capped_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest up to three small batches and summarize stored and skipped messages per batch."""
    folder = new_scratch_path(spark, "intake")
    ingest(
        spark, _open_message_topic(data_dir), folder, SMALL_BATCH_SIZE, CAPPED_BATCHES
    )
    return summarize_batches(read_journal(spark, folder))


def log_running_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports, consume the topic and return the progress logged by both jobs.

    Each job runs in a few steps and, after each step, logs every 10,000-record milestone reached.
    """
    folder = new_scratch_path(spark, "progress")
    exports = create_export_folder(spark, data_dir)
    publish_exports(
        spark,
        exports,
        FolderTopic(new_scratch_path(spark, "topic")),
        step_bytes=storage.size_in_bytes(spark, exports) // _PROGRESS_STEPS + 1,
        progress_log=ProgressLog(spark, folder, "publish"),
    )
    message_count = read_table(spark, data_dir, "track_messages").count()
    ingest(
        spark,
        _open_message_topic(data_dir),
        new_scratch_path(spark, "intake"),
        step_messages=max(message_count // _PROGRESS_STEPS, REPORT_INTERVAL_RECORDS),
        progress_log=ProgressLog(spark, folder, "ingest"),
    )
    return read_progress(spark, folder)


def decode_track_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each accepted message into a typed track row with its topic position."""
    decoded = messages.decode_tracks(
        repartition_small_scan(read_table(spark, data_dir, "track_messages"))
    )
    return decoded.select(*MESSAGE_POSITION_COLUMNS, *TRACK_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages the consumer skips and return their positions and rejection reasons.

    Quarantined rows keep their raw payloads so that they can be fixed and replayed.
    """
    rejected = messages.filter_rejected_messages(
        read_table(spark, data_dir, "track_messages")
    )
    quarantined = replace_table(rejected, new_scratch_path(spark, "quarantine"))
    return quarantined.select(
        *MESSAGE_POSITION_COLUMNS, "reason", "field_count", "byte_count"
    )


def csv_round_trip_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed track table as CSV messages and decode them again.

    This shows how to publish a table to the topic. All values are preserved except empty strings,
    which CSV cannot distinguish from null.
    """
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    topic.send(
        messages.encode_tracks(
            repartition_small_scan(read_table(spark, data_dir, "tracks"))
        )
    )
    return messages.decode_tracks(topic.read(spark)).select(*TRACK_COLUMNS)


def split_three_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the track table as three equal batches and return each row's batch and row number.

    Rows are split in id order, and each duplicate row gets its own position.
    """
    return build_three_batches(spark, data_dir).select(
        "batch_no", "row_no", "id", "track_id"
    )


def load_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder of batch files as a single typed track table.

    As in training, fields map to columns by position, and those that are missing, empty or cannot
    be cast to the column type become null.
    """
    return read_batch_files(spark, create_batch_file_folder(spark, data_dir))


def audit_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the name, header and record field counts of each file in the batch folder.

    Training reads fields by position and would not report any of these problems.
    """
    files = read_table(spark, data_dir, "batch_files")
    return audits.audit_files(files, records_of_files(repartition_small_scan(files)))


def batch_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each batch file's feature means drift from the means across all files.

    ``shift`` is in standard deviations, so anomalous batches can be spotted before training.
    """
    records = repartition_small_scan(
        records_of_files(read_training_batch_files(spark, data_dir))
    )
    return measure_drift(filter_training_rows(tracks_of_records(records)))


def intake_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure throughput in records per second at every 10,000th message and at the last one."""
    return audits.measure_throughput(read_table(spark, data_dir, "track_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resume offset and redelivered and missing offset counts per topic partition."""
    return audits.audit_offsets(read_table(spark, data_dir, "track_messages"))


def intake_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages remaining after each stage, from the topic to the derived ratings."""
    return audits.count_stages(read_table(spark, data_dir, "track_messages"))


def _open_message_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "track_messages"))
