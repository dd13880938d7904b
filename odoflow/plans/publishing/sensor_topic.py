"""Publish archived or sample events to the sensor topic directly from the executors."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odoflow import schemas
from odoflow.functions.draws import random_integer, random_uuid
from odoflow.functions.rules import NORMAL_RANGES
from odoflow.operators.codec import decode, build_sensor_payload
from odoflow.sources.scratch import new_table_path
from odoflow.sources.tables import read_table
from odoflow.sources.topics import FolderTopic, Topic

SAMPLE_TIME = datetime(2025, 5, 15, tzinfo=UTC)


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Append one message per event, serialized in the sensor payload format."""
    topic.append(events.select(build_sensor_payload()))


def generate_sample_events(
    cars: DataFrame, event_time: datetime, seed: int = 0
) -> DataFrame:
    """Generate one event per car, with measures sampled from their normal ranges.

    IDs and measures are deterministic given the car, event time and seed, so each new event time
    produces new events.
    """
    timestamp = F.lit(event_time)
    key_columns = ("car_id", F.unix_micros(timestamp))
    return cars.select(
        random_uuid(seed, *key_columns).alias("event_id"),
        timestamp.alias("event_time"),
        "car_id",
        *(
            random_integer(name, bounds, seed, *key_columns).cast("int").alias(name)
            for name, bounds in NORMAL_RANGES.items()
        ),
    )


def fleet_sample_publish(
    spark: SparkSession, data_dir: str, event_time: datetime = SAMPLE_TIME
) -> DataFrame:
    """Publish one sample event per car to a new sensor topic and return the decoded messages."""
    topic = FolderTopic(new_table_path(spark, "sensor-topic"))
    publish_events(
        generate_sample_events(read_table(spark, data_dir, "cars"), event_time), topic
    )
    return decode(topic.read(spark), schemas.SENSOR_EVENT).select(
        schemas.SENSOR_EVENT.names
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived readings to a new sensor topic and read them back with unparsed times."""
    topic = FolderTopic(new_table_path(spark, "sensor-topic"))
    publish_events(read_table(spark, data_dir, "sensor_readings"), topic)
    wire_schema = StructType.fromDDL(
        "car_id bigint, event_id string, event_time string, speed int, rpm int, gear int"
    )
    events = decode(topic.read(spark), wire_schema).select(wire_schema.names)
    return events.withColumnRenamed("event_time", "event_time_text")
