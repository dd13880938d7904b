"""Report, quarantine and retry the unmatched readings that enrichment drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.rules import DEFAULT_RULES, AlertRules
from odoflow.operators.enrich import join_car_dimensions, enrich, with_expected_gear
from odoflow.plans.fleet.changes import apply_changes
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.incremental import AppendTable, MergeTable
from odoflow.sources.scratch import materialize, create_scratch_folder
from odoflow.sources.tables import read_table


def summarize_dropped_by_car(
    readings: DataFrame, dimensions: Dimensions, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the drop reason and the reading and alert counts for each unmatched car id."""
    car_stats = (
        with_expected_gear(readings)
        .groupBy("car_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(rules.is_alert()).alias("n_alerts"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    joined = join_car_dimensions(
        car_stats, dimensions, keep_unmatched=True, hot_cars=()
    )
    reason = F.col("unmatched_reason").alias("reason")
    return joined.select("car_id", reason, *car_stats.columns[1:]).dropna(
        subset="reason"
    )


class QuarantineStore:
    """Stores unmatched readings in `folder/parked` and successful retries in `folder/recovered`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.parked = MergeTable(
            spark, f"{folder}/parked", schemas.SENSOR_EVENT.toDDL()
        )
        self.recovered = AppendTable(
            spark, f"{folder}/recovered", schemas.ENRICHED_EVENT.toDDL()
        )

    def park(self, readings: DataFrame, dimensions: Dimensions, load_no: int) -> None:
        """Quarantine readings that do not match the dimensions. Idempotent per `load_no`."""
        unmatched = _find_unmatched_readings(readings, dimensions)
        self.parked.rewrite(
            lambda existing: existing.unionByName(unmatched), f"load-{load_no}"
        )

    def retry(self, dimensions: Dimensions, attempt_no: int) -> None:
        """Move readings that now match to `recovered`. Interrupted attempts are safe to rerun."""
        label = f"attempt-{attempt_no}"
        if not self.parked.is_merged(label):
            self.recovered.append(enrich(self.parked.read(), dimensions), attempt_no)
            self.parked.rewrite(
                lambda existing: _find_unmatched_readings(existing, dimensions), label
            )


def _find_unmatched_readings(readings: DataFrame, dimensions: Dimensions) -> DataFrame:
    joined = join_car_dimensions(readings, dimensions, keep_unmatched=True)
    return joined.dropna(subset="unmatched_reason").select(schemas.SENSOR_EVENT.names)


def enrich_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cars whose readings enrichment drops and the number of alerts lost."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return summarize_dropped_by_car(readings, Dimensions.load(spark, data_dir))


def retry_unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined readings that can be enriched after applying the fleet changes."""
    dimensions = Dimensions.load(spark, data_dir)
    quarantine = QuarantineStore(spark, create_scratch_folder(spark, "holding"))
    quarantine.park(
        read_table(spark, data_dir, "sensor_readings"), dimensions, load_no=1
    )

    updated_cars = apply_changes(
        dimensions.cars, read_table(spark, data_dir, "car_changes")
    )
    quarantine.retry(
        dimensions._replace(cars=materialize(updated_cars, "cars")), attempt_no=1
    )
    return quarantine.recovered.read().drop("batch_no")
