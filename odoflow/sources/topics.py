"""Topics: append-only logs of JSON messages, backed by Kafka or a folder.

Both backends are read as `schemas.MESSAGE` rows, so jobs run unchanged on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from itertools import count
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from odoflow import schemas
from odoflow.sources import files
from odoflow.sources.tables import WriteError

# A Kafka message ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 48
# `monotonically_increasing_id` stores the row index within a task in its low bits.
_ROW_IN_TASK_MASK = 2**33 - 1
# Each append to a folder reserves IDs for this many tasks, with up to a billion messages each.
_APPEND_TASKS = 2**13
_APPEND_BITS = 43

# Default micro-batch size limits when processing a backlog. Topic options can override them.
BYTES_PER_BATCH = 1 << 30
RECORDS_PER_BATCH = 10_000_000


class Topic(Protocol):
    """The topic interface used by jobs. `path` is set only for folder-backed topics."""

    path: str | None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the beginning, or resume from the query's checkpoint."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""

    def append(self, payloads: DataFrame) -> None:
        """Publish the `value` column of a batch, from the executors."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that routes messages by their `channel` column, if present."""

    def channel(self, name: str) -> Topic:
        """Return the topic for reading a single channel's messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, written either by batch appends or by a single stream.

    Streaming writes are exactly-once and preserve each source message's ID and arrival time.
    `options` are passed to the file source, for example `maxBytesPerTrigger`.
    """

    path: str
    options: dict[str, str] = field(default_factory=dict)
    only_channel: str | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        has_file_limit = "maxfilespertrigger" in map(str.lower, self.options)
        rate_limit = {} if has_file_limit else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        return self._messages(spark.readStream.options(**rate_limit | self.options))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.read)

    def append(self, payloads: DataFrame) -> None:
        spark = payloads.sparkSession
        if files.exists(spark, f"{self.path}/_spark_metadata"):
            raise WriteError(
                f"{self.path} is fed by a stream; readers would not see a batch"
            )
        row_in_task = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        id_offset = row_in_task * _APPEND_TASKS + F.spark_partition_id()
        try:
            messages = payloads.coalesce(_APPEND_TASKS).select(
                (id_offset + self._reserve_ids(spark)).alias("message_id"),
                F.current_timestamp().alias("received_at"),
                "value",
            )
            messages.write.mode("append").parquet(self.path)
        except Exception as error:
            raise WriteError(f"could not publish to {self.path}") from error

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        writer = messages.writeStream.format("parquet").option("path", self.path)
        return (
            writer.partitionBy("channel") if "channel" in messages.columns else writer
        )

    def channel(self, name: str) -> FolderTopic:
        return replace(self, only_channel=name)

    def _messages(self, reader) -> DataFrame:
        if self.only_channel is None:
            return (
                reader.schema(schemas.MESSAGE)
                .parquet(self.path)
                .select(schemas.MESSAGE.names)
            )
        schema = StructType([*schemas.MESSAGE, StructField("channel", StringType())])
        messages = reader.schema(schema).parquet(self.path)
        return messages.filter(F.col("channel") == self.only_channel).drop("channel")

    def _reserve_ids(self, spark: SparkSession) -> int:
        """Reserve an ID range, unique even across concurrent producers, and return its first ID."""
        folder = f"{self.path}/_id_ranges"
        last_range = max(
            map(int, files.list_suffixes(spark, folder, "range_")), default=-1
        )
        if last_range < 0 and files.exists(spark, self.path):
            # The folder was copied from an existing log, so scan it once to skip past its IDs.
            max_id = F.greatest(F.max("message_id"), F.lit(-1))
            last_range = self.read(spark).agg(max_id).first()[0] >> _APPEND_BITS
        reserved = (
            n
            for n in count(last_range + 1)
            if files.try_create_marker(spark, f"{folder}/range_{n}")
        )
        return next(reserved) << _APPEND_BITS


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires the `spark-sql-kafka-0-10` package.

    Messages have no key, so a high-volume car does not create a hot partition.
    `options` are passed to the connector, for example `maxOffsetsPerTrigger`.
    """

    brokers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    path = None

    @property
    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    @property
    def stream_options(self) -> dict[str, str]:
        return {"maxOffsetsPerTrigger": str(RECORDS_PER_BATCH), **self.source_options}

    @property
    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.messages_from(
            spark.readStream.load(format="kafka", **self.stream_options)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.messages_from(
            spark.read.load(format="kafka", **self.source_options)
        )

    def append(self, payloads: DataFrame) -> None:
        try:
            self.records_from(payloads).write.save(format="kafka", **self.sink_options)
        except Exception as error:
            raise WriteError(
                f"could not publish to {self.name} at {self.brokers}"
            ) from error

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.records_from(messages)
            .writeStream.format("kafka")
            .options(**self.sink_options)
        )

    def channel(self, name: str) -> KafkaTopic:
        return replace(self, name=f"{self.name}-{name}")

    @staticmethod
    def messages_from(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to messages."""
        message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
            "offset"
        )
        return records.select(
            message_id.alias("message_id"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string"),
        )

    def records_from(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka sink records."""
        channel = ["channel"] if "channel" in messages.columns else []
        return messages.select(
            F.concat_ws("-", F.lit(self.name), *channel).alias("topic"), "value"
        )


def open_topic(address: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name` or at a folder path or URI.

    Either form may end in `?option=value&...`. The `channel` option selects a single channel.
    """
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    channel = options.pop("channel", None)
    parts = urlsplit(location)
    if parts.scheme != "kafka":
        topic = FolderTopic(location, options)
    elif parts.netloc and parts.path.strip("/"):
        topic = KafkaTopic(parts.netloc, parts.path.strip("/"), options)
    else:
        raise ValueError(f"expected kafka://host:port/topic, not {location}")
    return topic.channel(channel) if channel else topic
