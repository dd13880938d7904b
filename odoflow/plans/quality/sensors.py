"""Detect inactive, faulty and stuck sensors, and forward-fill short dropouts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from odoflow.functions.counters import max_aggs, sum_aggs
from odoflow.functions.rules import MEASURES, in_normal_range
from odoflow.functions.times import MINUTE, to_micros, micros_between
from odoflow.operators.points import (
    preaggregate_hot_keys,
    get_max_pair_points,
    filter_has_car_and_time,
)
from odoflow.operators.spans import SpanMergeRule, points_to_spans, sessionize
from odoflow.operators.windows import TIME_SLICE, with_lookback_columns
from odoflow.sources.tables import read_table


def summarize_health_by_car(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Summarize reading volume and data quality for each car that is registered or has readings."""
    is_incomplete = F.greatest(*(F.col(name).isNull() for name in MEASURES))
    counts = {
        "n_readings": F.count("*"),
        "n_no_time": F.count_if(F.col("event_time").isNull()),
        "n_incomplete": F.count_if(is_incomplete),
        "n_out_of_range": F.count_if(~in_normal_range(*MEASURES)),
    }
    reading_stats = (
        readings.dropna(subset="car_id")
        .groupBy("car_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max("event_time").alias("last_seen"),
        )
    )
    registered_cars = cars.select("car_id", F.lit(True).alias("registered"))
    return registered_cars.join(reading_stats, "car_id", "full").fillna(
        {"registered": False, **dict.fromkeys(counts, 0)}
    )


def find_stuck_sensor_runs(readings: DataFrame, minimum_points: int = 5) -> DataFrame:
    """Find runs of consecutive points where a moving car reports the same speed and rpm."""
    value_columns = ["speed", "rpm"]
    points = get_max_pair_points(readings, *value_columns, TIME_SLICE).withColumn(
        "n_points", F.lit(1)
    )
    runs = sessionize(
        points_to_spans(points, "event_time"),
        SpanMergeRule(["car_id"], same=value_columns, measures=sum_aggs("n_points")),
        keep=(F.col("n_points") >= minimum_points) & (F.col("speed") > 0),
    )
    bounds = F.col("start").alias("run_start"), F.col("end").alias("run_end")
    return runs.select("car_id", *bounds, "n_points", *value_columns)


def forward_fill_measures(
    readings: DataFrame, max_age: timedelta = MINUTE
) -> DataFrame:
    """Return one row per car and event time, forward-filling null measures for up to `max_age`."""
    points = preaggregate_hot_keys(
        filter_has_car_and_time(readings), *max_aggs(*MEASURES)
    )

    def get_last_values(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        values = {}
        for name in MEASURES:
            last_seen = F.max(
                F.when(F.col(name).isNotNull(), F.col("event_time"))
            ).over(running_window)
            is_fresh = micros_between(last_seen, "event_time") <= to_micros(max_age)
            values[f"last_{name}"] = F.when(
                is_fresh, F.last(name, ignorenulls=True).over(running_window)
            )
        return values

    filled_flags = (
        F.col(name).isNull() & F.col(f"last_{name}").isNotNull() for name in MEASURES
    )
    return with_lookback_columns(
        points, ["car_id"], "event_time", max_age, get_last_values, maxima=MEASURES
    ).select(
        "car_id",
        "event_time",
        *(F.col(f"last_{name}").alias(name) for name in MEASURES),
        sum(flag.cast("int") for flag in filled_flags).alias("n_filled"),
    )


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each car's registration status, activity, and missing and out-of-range values."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return summarize_health_by_car(readings, read_table(spark, data_dir, "cars"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of at least five points in which a sensor was stuck."""
    return find_stuck_sensor_runs(read_table(spark, data_dir, "sensor_readings"))


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill dropouts of up to one minute in the archive so alert rules can be evaluated."""
    return forward_fill_measures(read_table(spark, data_dir, "sensor_readings"))
