"""Track each car's latest reading and detect reporting gaps."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.functions.rules import MEASURES
from odoflow.functions.times import DAY, to_micros, micros_between, utc_date
from odoflow.operators.codec import decode
from odoflow.sources.incremental import SummaryTable
from odoflow.sources.scratch import new_table_path
from odoflow.streaming.replay import equal_periods, replay, replay_in_batches
from odoflow.streaming.runtime import LARGE_STATE_CONF, RunOptions, start

_READING_COLUMNS = ("event_time", "message_id", *MEASURES)


def _get_latest_readings(readings: DataFrame, n_messages: Column) -> DataFrame:
    latest = F.max(F.struct(*_READING_COLUMNS)).alias("newest")
    per_car = readings.groupBy("car_id").agg(latest, n_messages.alias("n_messages"))
    return per_car.select("car_id", "newest.*", "n_messages")


def latest_state_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the table that `start_latest_state` maintains at `path`."""
    schema = (
        "car_id bigint, message_id bigint, event_time timestamp, speed int, rpm int, gear int,"
        " n_messages bigint"
    )
    return SummaryTable(
        spark,
        path,
        schema,
        partial(_get_latest_readings, n_messages=F.max("n_messages")),
    )


def start_latest_state(
    messages: DataFrame, options: RunOptions, *, path: str
) -> StreamingQuery:
    """Maintain a table of each car's latest sensor message by event time, and its message count.

    Spark's state store holds every car, and each batch writes only the cars it updated.
    """
    spark = messages.sparkSession
    events = decode(messages, schemas.SENSOR_EVENT, ["car_id", "event_time", *MEASURES])
    states = _get_latest_readings(
        events.dropna(subset=["car_id", "event_time"]), F.count("*")
    )
    writer = states.writeStream.outputMode("update")
    writer = writer.foreachBatch(latest_state_table(spark, path).add)
    return start(spark, writer, options, LARGE_STATE_CONF, output=path)


def _aggregate_daily_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("car_id", "event_date").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def sightings_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the table that `start_sightings` maintains at `path`."""
    schema = "car_id bigint, event_date date, first_seen timestamp, last_seen timestamp"
    return SummaryTable(spark, path, schema, _aggregate_daily_sightings)


def start_sightings(
    readings: DataFrame, options: RunOptions, *, path: str
) -> StreamingQuery:
    """Track each car's first and last event time per UTC day, for `find_reporting_gaps`.

    A gap of a day or more cannot fall between those two timestamps, so they are the only state
    needed for a late reading to split or close a gap.
    """
    spark = readings.sparkSession
    sightings = readings.dropna(subset=["car_id", "event_time"]).select(
        "car_id",
        utc_date("event_time").alias("event_date"),
        F.col("event_time").alias("first_seen"),
        F.col("event_time").alias("last_seen"),
    )
    table = sightings_table(spark, path)
    writer = sightings.writeStream.foreachBatch(
        lambda batch, batch_no: table.add(_aggregate_daily_sightings(batch), batch_no)
    )
    return start(spark, writer, options, output=path)


def find_reporting_gaps(
    sightings: DataFrame, longer_than: timedelta = DAY
) -> DataFrame:
    """Return each car's reporting gaps. `back_at` is null if the gap is ongoing.

    The fleet's maximum event time is used as the current time.
    """
    if longer_than < DAY:
        raise ValueError("daily sightings only reveal silences of a day or more")
    max_event_time = sightings.agg(F.max("last_seen")).scalar()
    back_at = F.lead("first_seen").over(
        Window.partitionBy("car_id").orderBy("event_date")
    )
    gap_micros = micros_between("last_seen", F.coalesce("back_at", max_event_time))
    gaps = sightings.select("car_id", "last_seen", back_at.alias("back_at"))
    return gaps.filter(gap_micros > to_micros(longer_than))


def stream_latest_car_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor topic in several batches and return each car's latest reading."""
    path = new_table_path(spark, "latest-state")
    job = partial(start_latest_state, path=path)
    replay_in_batches(spark, data_dir, "sensor_messages", equal_periods, job)
    return latest_state_table(spark, path).read()


def stream_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived readings and return reporting gaps longer than 24 hours."""
    path = new_table_path(spark, "sightings")
    replay(spark, data_dir, "sensor_readings", partial(start_sightings, path=path))
    return find_reporting_gaps(sightings_table(spark, path).read())
