"""Ingest streams into landing tables, with message validation and event deduplication."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.functions.rules import MEASURES, in_normal_range
from odoflow.functions.times import utc_date
from odoflow.operators.codec import decode
from odoflow.operators.dedup import deduplicate_stream
from odoflow.sources.incremental import AppendTable
from odoflow.sources.scratch import cached, new_table_path
from odoflow.streaming.replay import replay
from odoflow.streaming.runtime import LARGE_STATE_CONF, RunOptions, start


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode sensor messages and record validation failures in `reason` and `bad_field`.

    `reason` is the first match among `broken`, `missing_field` and `out_of_range`, or null for a
    valid message.
    """
    fields = schemas.SENSOR_EVENT.names
    missing_field = F.coalesce(*(F.when(F.col(name).isNull(), name) for name in fields))
    out_of_range_field = F.coalesce(
        *(F.when(~in_normal_range(name), name) for name in MEASURES)
    )
    reason = (
        F.when(~F.col("is_object"), "broken")
        .when(missing_field.isNotNull(), "missing_field")
        .when(out_of_range_field.isNotNull(), "out_of_range")
    )
    bad_field = F.when(
        F.col("is_object"), F.coalesce(missing_field, out_of_range_field)
    )
    events = decode(messages, schemas.SENSOR_EVENT)
    return events.withColumns({"reason": reason, "bad_field": bad_field})


def landed_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of valid messages that `start_validation` writes under `path`."""
    schema = f"message_id bigint, received_at timestamp, {schemas.SENSOR_EVENT.toDDL()}, event_date date"
    return AppendTable(spark, f"{path}/landed", schema, ["event_date"])


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected messages that `start_validation` writes under `path`."""
    schema = "message_id bigint, reason string, bad_field string, value string"
    return AppendTable(spark, f"{path}/quarantine", schema)


def start_validation(
    messages: DataFrame, options: RunOptions, *, path: str
) -> StreamingQuery:
    """Write valid messages to `path/landed` as typed rows, and the rest to `path/quarantine`."""
    spark = messages.sparkSession
    is_rejected = F.col("reason").isNotNull()
    validated = validate_messages(messages).withColumns(
        {
            "event_date": utc_date("event_time"),
            "value": F.when(is_rejected, F.col("value")),
        }
    )
    landed = landed_table(spark, path)
    quarantine = quarantine_table(spark, path)

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            landed.append(batch.filter(~is_rejected), batch_no)
            quarantine.append(batch.filter(is_rejected), batch_no)

    return start(
        spark, validated.writeStream.foreachBatch(write_batch), options, output=path
    )


def deduplicated_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the deduplicated table. Readings without an ID are in the `has_id=false` partition."""
    schema = f"{schemas.SENSOR_EVENT.toDDL()}, received_at timestamp, has_id boolean"
    return AppendTable(spark, path, schema, ["has_id"])


def start_deduplication(
    readings: DataFrame, options: RunOptions, *, path: str
) -> StreamingQuery:
    """Deduplicate by `event_id`, keeping the earliest delivery however late duplicates arrive.

    Ties on arrival time are broken by event time, car ID and measures, in ascending order.
    """
    spark = readings.sparkSession
    has_id = F.col("event_id").isNotNull()
    order_by = ["received_at", "event_time", "car_id", *MEASURES]
    deduplicated = deduplicate_stream(readings.filter(has_id), ["event_id"], order_by)
    output = deduplicated.unionByName(
        readings.filter(~has_id).select(deduplicated.columns)
    )
    writer = output.withColumn("has_id", has_id).writeStream.outputMode("update")
    writer = writer.foreachBatch(deduplicated_table(spark, path).append)
    return start(spark, writer, options, LARGE_STATE_CONF, output=path)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor topic and return the invalid messages with their rejection reasons."""
    path = new_table_path(spark, "validated")
    replay(spark, data_dir, "sensor_messages", partial(start_validation, path=path))
    return quarantine_table(spark, path).read().drop("batch_no")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived readings and return the first delivery of each `event_id`."""
    path = new_table_path(spark, "deduplicated")
    replay(spark, data_dir, "sensor_readings", partial(start_deduplication, path=path))
    events = deduplicated_table(spark, path).read().filter("has_id")
    return events.select(schemas.SENSOR_READINGS.names)
