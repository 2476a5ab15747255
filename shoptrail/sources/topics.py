"""Message topics backed by Kafka or by a folder of Parquet files.

Both expose the columns `message_id`, `received_at` and `value`, so jobs can use them
interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)
from pyspark.sql.types import LongType, StructField, StructType

from shoptrail import schemas
from shoptrail.sources import files
from shoptrail.sources.batch_tables import write_atomically
from shoptrail.sources.parquet import STREAM_BYTES_PER_CORE

StartPosition = Literal["earliest", "latest"]

# A micro-batch may have only a few files. Small row groups let all cores read them in parallel.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "100000"}

# Maximum messages per core in a micro-batch, for sources rate-limited by count rather than bytes.
MESSAGES_PER_CORE = 2_000_000

# A Kafka message ID packs the offset into the high bits and the partition into the low bits.
_PARTITION_BITS = 16


class Topic(Protocol):
    """A queue of keyless text messages."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the `value` of each row as one message."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def subscribe(self, work_dir: str, start: StartPosition = "latest") -> DataFrame:
        """Return a message stream for the job that checkpoints its position in `work_dir`.

        `start` applies only to the first run; later runs resume from the saved position.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    `options` are passed to the connector, e.g. `maxOffsetsPerTrigger` or `kafka.security.protocol`.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages with at-least-once delivery. Task retries may produce duplicates."""
        writer = messages_df.select("value").write.format("kafka")
        writer.options(**self.connector_options(topic=self.name)).save()

    def read(self) -> DataFrame:
        """Read all messages still retained by the brokers."""
        reader = self.spark.read.format("kafka")
        return parse_kafka_records(
            reader.options(**self.connector_options(subscribe=self.name)).load()
        )

    def subscribe(self, work_dir: str, start: StartPosition = "latest") -> DataFrame:
        """Return a message stream. The connector tracks offsets in the job's checkpoint."""
        reader = self.spark.readStream.format("kafka")
        return parse_kafka_records(
            reader.options(**self.subscription_options(start)).load()
        )

    def subscription_options(self, start: StartPosition) -> dict[str, str]:
        """Return streaming connector options that split a backlog into bounded micro-batches."""
        max_offsets = str(
            MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self.connector_options(
            subscribe=self.name, startingOffsets=start, maxOffsetsPerTrigger=max_offsets
        )

    def connector_options(self, **defaults: str) -> dict[str, str]:
        """Merge the bootstrap servers and `defaults` with `options`, which take precedence."""
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer, file-based topic where each `publish` appends a numbered Parquet segment.

    Each micro-batch reads whole files up to `batch_bytes_per_core` per core. Remaining files are
    deferred to later batches.
    """

    spark: SparkSession
    path: str
    batch_bytes_per_core: int = STREAM_BYTES_PER_CORE

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages with the current timestamp and IDs above those of the latest segment."""
        self.deliver(
            messages_df.select(
                (monotonically_increasing_id() + self._latest_id() + 1).alias(
                    "message_id"
                ),
                current_timestamp().alias("received_at"),
                "value",
            )
        )

    def deliver(self, messages_df: DataFrame) -> None:
        """Atomically append messages, preserving their IDs and arrival timestamps."""
        writer = messages_df.select(*schemas.MESSAGES.names).write.options(
            **SMALL_ROW_GROUPS
        )
        write_atomically(
            writer, self.spark, f"{self.path}/segment={self.segment_count()}"
        )

    def read(self) -> DataFrame:
        """Read all messages in the folder."""
        return self._segments(self.spark.read).drop("segment")

    def subscribe(self, work_dir: str, start: StartPosition = "latest") -> DataFrame:
        """Return a message stream. Partition pruning skips segments before the start position."""
        saved_positions = files.parse_partition_values(
            files.list_entry_names(self.spark, work_dir), "first_segment"
        )
        if saved_positions:
            first_segment = saved_positions[0]
        else:
            first_segment = self.segment_count() if start == "latest" else 0
            files.make_folder(self.spark, f"{work_dir}/first_segment={first_segment}")
        max_bytes = (
            self.batch_bytes_per_core * self.spark.sparkContext.defaultParallelism
        )
        segments_df = self._segments(
            self.spark.readStream.option("maxBytesPerTrigger", max_bytes)
        )
        return segments_df.filter(col("segment") >= first_segment).drop("segment")

    def segment_count(self) -> int:
        """Return the number of segments written so far."""
        segment_ids = files.parse_partition_values(
            files.list_entry_names(self.spark, self.path), "segment"
        )
        return max(segment_ids, default=-1) + 1

    def _segments(self, reader) -> DataFrame:
        files.make_folder(self.spark, self.path)
        schema = StructType([*schemas.MESSAGES, StructField("segment", LongType())])
        return reader.schema(schema).parquet(self.path)

    def _latest_id(self) -> int:
        reader = self.spark.read.schema(schemas.MESSAGES)
        for segment_id in reversed(range(self.segment_count())):
            segment_df = reader.parquet(f"{self.path}/segment={segment_id}")
            if (max_id := segment_df.agg(F.max("message_id")).first()[0]) is not None:
                return max_id
        return 0
