"""Batch enrichment backfill for archived readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.times import utc_date
from odoflow.operators.as_of import join_as_of
from odoflow.operators.enrich import enrich
from odoflow.plans.fleet.changes import build_car_state_history
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.scratch import new_table_path
from odoflow.sources.tables import read_table, replace_table


def write_enriched(readings: DataFrame, dimensions: Dimensions, path: str) -> DataFrame:
    """Overwrite the enriched readings table, partitioned by UTC event date, and read it back.

    Rows are not repartitioned by date, since that would send an entire day to a single task.
    """
    enriched = enrich(readings.select(schemas.SENSOR_EVENT.names), dimensions)
    enriched_with_date = enriched.withColumn("event_date", utc_date("event_time"))
    return replace_table(enriched_with_date, path, "event_date")


def enrich_all(readings: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich readings, keeping unmatched rows; `is_matched` is true if all dimensions matched."""
    enriched = enrich(
        readings.select(schemas.SENSOR_EVENT.names), dimensions, keep_unmatched=True
    )
    is_matched = F.col("unmatched_reason").isNull().alias("is_matched")
    return enriched.select(*schemas.ENRICHED_EVENT.names, is_matched)


def join_car_state_as_of(
    readings: DataFrame, cars: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join readings to car state as of event time, dropping cars not in the fleet at that time."""
    joined = join_as_of(
        readings,
        build_car_state_history(cars, changes),
        "car_id",
        "event_time",
        "since",
    )
    return joined.filter(~F.col("retired")).select(
        *schemas.SENSOR_EVENT.names, *schemas.CAR_STATE_COLUMNS, "change_id"
    )


def enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the readings of known cars, write them partitioned by date and read them back."""
    readings = read_table(spark, data_dir, "sensor_readings")
    path = new_table_path(spark, "enriched")
    return write_enriched(readings, Dimensions.load(spark, data_dir), path)


def enrich_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all readings, including those whose car, model or color is unknown."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return enrich_all(readings, Dimensions.load(spark, data_dir))


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its car's driver, model and color as of event time."""
    table_names = ("sensor_readings", "cars", "car_changes")
    return join_car_state_as_of(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
