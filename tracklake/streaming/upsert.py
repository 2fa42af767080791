"""Upsert topic messages into a table that holds the latest row for each track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tracklake.errors import MissingInputError
from tracklake.functions.numbers import is_number
from tracklake.operators.frames import get_latest_per_key, repartition_small_scan
from tracklake.operators.messages import decode_tracks
from tracklake.schema import TRACK_COLUMNS, TRACK_SCHEMA
from tracklake.sources import storage
from tracklake.streaming.runner import (
    await_termination,
    open_micro_batch_table,
    start_stream,
    make_idempotent_writer,
)

_CHANGE_SCHEMA = f"{TRACK_SCHEMA}, sent_at timestamp_ntz, message_id bigint"
_SNAPSHOT_SCHEMA = f"{_CHANGE_SCHEMA}, was_listed boolean"
_VERSION_ORDER_COLUMNS = ("sent_at", "message_id")
_NO_MICRO_BATCH_ID = -1


class CurrentTracksTable:
    """A merge-on-read track table in ``folder``, stored as a snapshot plus later changes.

    Track IDs are random, so even a small micro-batch touches every part of a large table. Each
    micro-batch is therefore stored as a separate change set and merged at read time. Changes are
    compacted into a new snapshot only when they exceed ``compaction_ratio`` of the snapshot's
    size or reach ``max_pending_batches`` micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compaction_ratio: float = 0.1,
        max_pending_batches: int = 100,
    ):
        self.spark = spark
        self.folder = folder
        self.rewrite_share = compaction_ratio
        self.most_pending = max_pending_batches
        self.snapshots = open_micro_batch_table(spark, folder, "snapshots")
        self.changes = open_micro_batch_table(spark, folder, "changes")

    def start_from(self, tracks: DataFrame) -> None:
        """Create the initial snapshot if none exists, keeping the highest-``id`` row per track."""
        if self.snapshots.latest() is not None:
            return
        initial_df = get_latest_per_key(
            _filter_valid_tracks(tracks), ["track_id"], ["id"]
        )
        with self.snapshots.add(_NO_MICRO_BATCH_ID) as path:
            initial_df.withColumn("was_listed", lit(True)).write.parquet(path)

    def follow(self, messages: DataFrame) -> None:
        """Upsert all new messages from a stream. The table must already be initialized."""
        self._snapshot()
        await_termination(start_stream(messages, self.folder, self.merge))

    def merge(self, messages: DataFrame, micro_batch_id: int) -> None:
        """Upsert one micro-batch. The latest ``sent_at`` wins, so late data and replays are safe."""
        snapshot_id = self._snapshot()
        make_idempotent_writer(self.changes, _get_latest_records)(
            messages, micro_batch_id
        )
        pending_paths = [
            self.changes.path(commit_id) for commit_id in self._pending(snapshot_id)
        ]
        pending_bytes = sum(
            storage.size_in_bytes(self.spark, path) for path in pending_paths
        )
        snapshot_bytes = storage.size_in_bytes(
            self.spark, self.snapshots.path(snapshot_id)
        )
        if (
            len(pending_paths) >= self.most_pending
            or pending_bytes > self.rewrite_share * snapshot_bytes
        ):
            with self.snapshots.add(micro_batch_id) as path:
                self._merged().write.parquet(path)

    def read(self) -> DataFrame:
        """Return the current rows with their ``origin`` and source ``message_id``."""
        origin = (
            when(col("message_id").isNull(), "kept")
            .when(col("was_listed"), "updated")
            .otherwise("inserted")
        )
        return self._merged().select(
            *TRACK_COLUMNS, origin.alias("origin"), "message_id"
        )

    def _merged(self) -> DataFrame:
        """Apply pending changes. Spark broadcasts small change sets, avoiding a snapshot shuffle."""
        snapshot_id = self._snapshot()
        snapshot_df = self.snapshots.read(_SNAPSHOT_SCHEMA, [snapshot_id])
        pending_ids = self._pending(snapshot_id)
        if not pending_ids:
            return snapshot_df
        changes_df = self.changes.read(_CHANGE_SCHEMA, pending_ids).withColumn(
            "was_listed", lit(False)
        )
        versions_df = snapshot_df.join(changes_df, "track_id", "left_semi").unionByName(
            changes_df
        )
        latest_df = get_latest_per_key(
            versions_df,
            ["track_id"],
            _VERSION_ORDER_COLUMNS,
            was_listed=F.max("was_listed"),
        )
        return snapshot_df.join(changes_df, "track_id", "left_anti").unionByName(
            latest_df
        )

    def _snapshot(self) -> int:
        snapshot_id = self.snapshots.latest()
        if snapshot_id is None:
            raise MissingInputError(
                f"Cannot find a starting track table at {self.folder}"
            )
        return snapshot_id

    def _pending(self, snapshot_id: int) -> list[int]:
        return [
            commit_id for commit_id in self.changes.numbers() if commit_id > snapshot_id
        ]


def _filter_valid_tracks(tracks: DataFrame) -> DataFrame:
    return tracks.filter(col("track_id").isNotNull() & is_number(col("popularity")))


def _get_latest_records(messages: DataFrame) -> DataFrame:
    records = _filter_valid_tracks(decode_tracks(repartition_small_scan(messages)))
    return get_latest_per_key(
        records.select(*TRACK_COLUMNS, *_VERSION_ORDER_COLUMNS),
        ["track_id"],
        _VERSION_ORDER_COLUMNS,
    )
