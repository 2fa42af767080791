"""The track topic, backed by either a Kafka broker or a folder of Parquet files.

Both backends accept a ``payload`` column and return ``MESSAGE_SCHEMA`` rows, so jobs run on either.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    localtimestamp,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from tracklake.schema import MESSAGE_SCHEMA
from tracklake.sources import storage
from tracklake.sources.tables import LISTING_SCHEMA, stream_files

# Delivery guarantees and batching settings for the Kafka producer.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.compression.type": "gzip",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
}

# Starting offsets and fetch limits for the Kafka consumer.
CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "kafka.max.poll.records": "10000",
    "kafka.fetch.max.bytes": "52428800",
}

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. A consumer stops once it has read every file.

    By default a micro-batch includes all unread files, so a consumer can order messages globally.
    Set ``files_per_delivery`` only if older files contain earlier messages.
    """

    path: str
    files_per_delivery: int | None = None
    idle_seconds: float | None = None

    def send(self, payloads: DataFrame) -> None:
        """Append messages. Each write task adds a new topic partition after the existing ones."""
        existing_df = self.read(payloads.sparkSession)
        next_partition = (
            existing_df.agg(F.max("topic_partition") + 1).first()[0]
            if existing_df.inputFiles()
            else 0
        )
        message_id = monotonically_increasing_id() + (
            (next_partition or 0) << _ROW_BITS
        )
        messages = payloads.select(message_id.alias("message_id"), "payload").select(
            "message_id",
            shiftright("message_id", _ROW_BITS).cast("int").alias("topic_partition"),
            (col("message_id") % (1 << _ROW_BITS)).alias("topic_offset"),
            localtimestamp().alias("sent_at"),
            "payload",
        )
        messages.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            storage.ensure_folder(spark, self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest."""
        return self._stream(spark, MESSAGE_SCHEMA, "parquet")

    def stream_paths(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each file in a micro-batch, for use with :meth:`read_paths`."""
        return self._stream(spark, LISTING_SCHEMA, "binaryFile").select("path")

    def read_paths(self, paths_df: DataFrame) -> DataFrame:
        """Batch-read a micro-batch's files. Unlike streaming, this allows pruning and pushdown."""
        escaped_paths = [
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", row.path) for row in paths_df.collect()
        ]
        return paths_df.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(*escaped_paths)

    def _stream(self, spark: SparkSession, schema: str, file_format: str) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_delivery}
            if self.files_per_delivery
            else {}
        )
        path = storage.require_path(spark, self.path, "the topic folder")
        return stream_files(spark, path, schema, file_format, **options)


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package. A consumer stops when idle.

    Consumer offsets are stored in the stream checkpoint, next to the output, rather than
    committed to the broker; ``group`` only identifies the consumer to the broker.
    """

    servers: str
    name: str = "tracks"
    group: str = "tracklake"
    messages_per_delivery: int = 10_000_000
    idle_seconds: float | None = 60

    def producer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
        }

    def consumer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "groupIdPrefix": self.group,
            "maxOffsetsPerTrigger": str(self.messages_per_delivery),
            **CONSUMER_OPTIONS,
        }

    def send(self, payloads: DataFrame) -> None:
        """Send unkeyed messages with at-least-once delivery. Tasks flush before they succeed."""
        values_df = payloads.select(col("payload").alias("value"))
        values_df.write.format("kafka").options(**self.producer_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the broker."""
        return from_broker_records(
            spark.read.load(format="kafka", **self.consumer_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest offset."""
        return from_broker_records(
            spark.readStream.load(format="kafka", **self.consumer_options())
        )


Topic = FolderTopic | BrokerTopic


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs interleave partitions and preserve order in each."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        col("value").alias("payload"),
    )


def open_topic(address: str) -> Topic:
    """Return the topic for a ``kafka://host:port[,host:port]/name`` URI or a folder path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return BrokerTopic(servers, name) if name else BrokerTopic(servers)
