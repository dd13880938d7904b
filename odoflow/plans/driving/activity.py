"""Fleet activity summary tables: exact aggregates per car and day, sketches per quarter hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions.counters import max_aggs, sum_aggs
from odoflow.functions.rules import DEFAULT_RULES, AlertRules
from odoflow.functions.times import DAY, QUARTER_HOUR, period_start, utc_date
from odoflow.operators.enrich import with_expected_gear
from odoflow.operators.points import filter_has_car_and_time
from odoflow.sources.incremental import MergeTable
from odoflow.sources.scratch import new_table_path, temporary_folder
from odoflow.sources.tables import read_table, replace_table

# HyperLogLog with 2^14 buckets: at most 16 KB, and a standard error of 0.8 percent.
_SKETCH_BITS = 14


class LoadedDayChangedError(ValueError):
    """Raised when the reading count changes for an arrival date already loaded as complete."""


def car_days_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the target table of `load_car_days`, with speed as a sum so increments are additive."""
    schema = (
        "car_id bigint, event_date date, n_readings bigint, n_alerts bigint, n_speeds bigint,"
        " speed_total bigint, maximum_speed int, maximum_rpm int, last_load date"
    )
    return MergeTable(
        spark, path, schema, ["car_id", "event_date"], {"day": F.col("event_date")}
    )


def load_car_days(
    readings: DataFrame,
    path: str,
    rules: AlertRules = DEFAULT_RULES,
    through: date | None = None,
) -> list[date]:
    """Merge readings into the daily summary per car, one increment per UTC arrival date.

    `through` is the last date whose readings have all arrived; if omitted, the archive is assumed
    complete. Previously loaded dates are skipped, so rerunning resumes an interrupted load.
    Returns the dates loaded by this run. If the reading count of a loaded date has changed,
    `LoadedDayChangedError` is raised and nothing is loaded.

    The readings are scanned once regardless of how many days they cover, and an increment rewrites
    only the event date partitions for which it has readings.
    """
    if through:
        readings = readings.filter(utc_date("received_at") <= through)
    spark = readings.sparkSession
    table = car_days_table(spark, path)
    increments = (
        with_expected_gear(filter_has_car_and_time(readings))
        .groupBy(
            "car_id",
            utc_date("event_time").alias("event_date"),
            utc_date("received_at").alias("last_load"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(rules.is_alert()).alias("n_alerts"),
            F.count("speed").alias("n_speeds"),
            F.sum("speed").alias("speed_total"),
            F.max("speed").alias("maximum_speed"),
            F.max("rpm").alias("maximum_rpm"),
        )
    )
    merge_aggs = [
        *sum_aggs("n_readings", "n_alerts", "n_speeds", "speed_total"),
        *max_aggs("maximum_speed", "maximum_rpm", "last_load"),
    ]
    loaded_days = []
    with temporary_folder(spark, "increments") as staging_dir:
        increments = replace_table(increments, staging_dir, "last_load")
        daily_counts = sorted(
            increments.groupBy("last_load").sum("n_readings").collect()
        )
        previous_counts = dict(label.split("_") for label in table.merged_labels())
        changed_days = [
            str(day)
            for day, n in daily_counts
            if int(previous_counts.get(str(day), n)) != n
        ]
        if changed_days:
            raise LoadedDayChangedError(
                f"readings that arrived on {', '.join(changed_days)} differ from {path}"
            )
        for day, n in daily_counts:
            if table.accumulate(
                increments.filter(F.col("last_load") == day), merge_aggs, f"{day}_{n}"
            ):
                loaded_days.append(day)
    return loaded_days


def read_car_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily summary maintained by `load_car_days`."""
    car_days = car_days_table(spark, path).read()
    mean_speed = F.try_divide("speed_total", "n_speeds").alias("mean_speed")
    count_cols = ["n_readings", "n_alerts"]
    max_cols = ["maximum_speed", "maximum_rpm", "last_load"]
    return car_days.select("car_id", "event_date", *count_cols, mean_speed, *max_cols)


def build_quarter_hour_sketches(
    readings: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Build mergeable HyperLogLog sketches of active and alerting cars per quarter hour."""
    alerting_car = F.when(rules.is_alert(), F.col("car_id"))
    return (
        with_expected_gear(filter_has_car_and_time(readings))
        .groupBy(period_start("event_time", QUARTER_HOUR).alias("quarter_hour"))
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg("car_id", _SKETCH_BITS).alias("active_cars"),
            F.hll_sketch_agg(alerting_car, _SKETCH_BITS).alias("alerting_cars"),
        )
    )


def estimate_distinct_cars(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cars per quarter hour, per day and overall from quarter-hour sketches."""
    period_starts = {
        "quarter_hour": F.col("quarter_hour"),
        "day": period_start("quarter_hour", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("active_cars", "alerting_cars")
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*sum_aggs("n_readings"), *estimates)
    )


def car_days_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive incrementally by day and return the daily summary per car."""
    path = new_table_path(spark, "car-days")
    load_car_days(read_table(spark, data_dir, "sensor_readings"), path)
    return read_car_days(spark, path)


def approx_active_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active and alerting cars from stored quarter-hour sketches."""
    sketches = build_quarter_hour_sketches(
        read_table(spark, data_dir, "sensor_readings")
    )
    return estimate_distinct_cars(
        replace_table(sketches, new_table_path(spark, "car-sketches"))
    )
