"""Publish decoded events to a downstream topic."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from odoflow.operators.codec import decode, encode_payload
from odoflow.sources.topics import Topic
from odoflow.streaming.runtime import RunOptions, start

_ENVELOPE_COLUMNS = ("message_id", "received_at", "channel")


def forward_events(
    events: DataFrame,
    schema: StructType,
    target: Topic,
    options: RunOptions,
    run_no: int | None = None,
) -> StreamingQuery:
    """Serialize each event's `schema` fields as JSON and append them to the target topic.

    `run_no`, if given, is added to every payload, to trace it to the deployment that wrote it.
    """
    lineage_columns = [] if run_no is None else [F.lit(run_no).alias("run_no")]
    envelope_columns = [name for name in _ENVELOPE_COLUMNS if name in events.columns]
    messages = events.select(
        *envelope_columns, encode_payload(*schema.names, *lineage_columns)
    )
    writer = target.writer(messages).outputMode("append")
    return start(events.sparkSession, writer, options, output=target.path)


def read_published(
    spark: SparkSession,
    topic: Topic,
    schema: StructType,
    fields: Collection[str] | None = None,
) -> DataFrame:
    """Read and decode a topic's messages. `fields` may include schema fields and `run_no`."""
    schema_with_run_no = StructType([*schema, StructField("run_no", IntegerType())])
    return decode(topic.read(spark), schema_with_run_no, fields or schema.names)
