"""Compact integer surrogate keys for events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.operators.ranking import with_global_row_number
from odoflow.sources.tables import read_table

FIRST_EVENT_KEY = 1_000_000


def assign_surrogate_keys(
    readings: DataFrame, first_key: int = FIRST_EVENT_KEY
) -> DataFrame:
    """Assign consecutive surrogate keys to event IDs.

    Ordering by first arrival keeps existing keys stable when later readings are added.
    """
    events = readings.dropna(subset="event_id").groupBy("event_id")
    first_arrivals = events.agg(F.min("received_at").alias("first_received"))
    return with_global_row_number(
        first_arrivals, ["first_received", "event_id"], "event_key", first_key
    )


def event_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive integer surrogate key to each event ID in the archive."""
    return assign_surrogate_keys(read_table(spark, data_dir, "sensor_readings"))
