"""Detect late and duplicate deliveries and measure their impact."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoflow.functions.times import (
    DAY,
    MINUTE,
    QUARTER_HOUR,
    to_micros,
    micros_between,
    period_index,
    period_start,
    shift_time,
)
from odoflow.operators.counting import timed_alerts
from odoflow.operators.lookup import lookup_join, split_hot_keys
from odoflow.operators.points import filter_has_car_and_time
from odoflow.operators.windows import MergeableAggregate, with_running_aggregates
from odoflow.schemas import SENSOR_EVENT
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

CANDIDATE_LATENESS_MINUTES = (0, 1, 5, 15, 60, 360, 1440)


def _get_window_close_times(alerts: DataFrame) -> DataFrame:
    """Return each window's close time: the first arrival for any window after the next one."""
    current_start = F.col("window_start")
    previous_start = shift_time("window_start", -QUARTER_HOUR)
    first_arrivals = alerts.groupBy(current_start).agg(
        F.min("received_at").alias("arrival")
    )
    # Shift each arrival back one window so that it closes exactly the windows preceding its row.
    shifted_arrivals = (
        first_arrivals.withColumn(
            "position", F.explode(F.array(previous_start, current_start))
        )
        .groupBy("position")
        .agg(
            F.min(F.when(F.col("position") < current_start, F.col("arrival"))).alias(
                "arrival"
            )
        )
    )
    aggs = {"closes_at": MergeableAggregate(F.min, F.col("arrival"))}
    close_times = with_running_aggregates(
        shifted_arrivals, [], "position", period_index("position", DAY), after=aggs
    )
    return close_times.select(F.col("position").alias("window_start"), "closes_at")


def audit_late_alerts(alerts: DataFrame) -> DataFrame:
    """Report the late alerts each window would drop with 15 minutes of allowed lateness.

    Comparing each alert with its window's close time avoids sorting the alerts by arrival time.
    """
    window_start = period_start("event_time", QUARTER_HOUR).alias("window_start")
    alerts = materialize(alerts.select(window_start, "received_at", "speed"), "alerts")
    close_times = materialize(_get_window_close_times(alerts), "closing-times")
    is_late = (F.col("received_at") > F.col("closes_at")).eqNullSafe(True)
    return (
        lookup_join(alerts, close_times, "window_start")
        .groupBy("window_start")
        .agg(
            F.count("*").alias("num_of_rows"),
            F.count_if(is_late).alias("num_late"),
            F.max("speed").alias("maximum_speed"),
            F.max(F.when(~is_late, F.col("speed"))).alias("maximum_speed_on_time"),
        )
    )


def sweep_lateness(
    readings: DataFrame, lateness_minutes: Sequence[int] = CANDIDATE_LATENESS_MINUTES
) -> DataFrame:
    """Count late readings and affected cars and windows per lateness threshold in a single scan."""
    delays = readings.dropna(subset="event_time").select(
        "car_id",
        period_index("event_time", QUARTER_HOUR).alias("window_no"),
        micros_between("event_time", "received_at").alias("delay"),
    )
    thresholds = {
        f"late_{index}": minutes for index, minutes in enumerate(lateness_minutes)
    }
    # One row per car and one per window. Every reading has a window, so totals use the window rows.
    grouped_counts = delays.groupingSets(
        [["car_id"], ["window_no"]], "car_id", "window_no"
    ).agg(
        F.count("*").alias("n_readings"),
        *(
            F.count_if(F.col("delay") > to_micros(minutes * MINUTE)).alias(name)
            for name, minutes in thresholds.items()
        ),
    )

    def sum_window_rows(name: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("window_no").isNotNull(), F.col(name))))

    results = (
        F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            sum_window_rows(name).alias("n_late"),
            F.try_divide(sum_window_rows(name), sum_window_rows("n_readings")).alias(
                "late_share"
            ),
            F.count(F.when(F.col(name) > 0, F.col("car_id"))).alias("n_cars"),
            F.count(F.when(F.col(name) > 0, F.col("window_no"))).alias("n_windows"),
        )
        for name, minutes in thresholds.items()
    )
    return grouped_counts.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def find_fast_clocks(readings: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Find cars with readings whose event time is more than `tolerance` ahead of arrival time.

    A single such reading advances the watermark for the whole fleet and closes windows early.
    """
    clock_skew = micros_between("received_at", "event_time")
    is_ahead = clock_skew > to_micros(tolerance)
    return (
        filter_has_car_and_time(readings)
        .groupBy("car_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_ahead).alias("n_ahead"),
            (F.max(clock_skew) / 1e6).alias("maximum_lead_seconds"),
            F.max(F.when(is_ahead, F.col("received_at"))).alias("last_ahead_at"),
        )
        .filter(F.col("n_ahead") > 0)
    )


def _aggregate_event_ids(readings: DataFrame) -> DataFrame:
    """Compute the row count, variant count and first and last arrival times per event ID.

    Uses a single shuffle that sends all rows for an ID to one task.
    """
    value_columns = [name for name in SENSOR_EVENT.names if name != "event_id"]
    window = Window.partitionBy("event_id").orderBy(*value_columns)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    running_stats = readings.select(
        "event_id",
        F.count("*").over(running_window).alias("n_rows"),
        F.dense_rank().over(window).cast("long").alias("n_variants"),
        F.min("received_at").over(running_window).alias("first_received"),
        F.max("received_at").over(running_window).alias("last_received"),
        F.lead("event_id").over(window).isNull().alias("_is_last"),
    )
    return running_stats.filter("_is_last").drop("_is_last")


def _aggregate_hot_event_ids(readings: DataFrame) -> DataFrame:
    """Compute the same result as `_aggregate_event_ids` for hot keys, using two shuffles.

    Duplicates are combined map-side before the first shuffle, which distributes an ID's variants
    across partitions.
    """
    return (
        readings.groupBy(*SENSOR_EVENT.names)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .groupBy("event_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_variants"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
    )


def find_duplicate_events(readings: DataFrame) -> DataFrame:
    """Find duplicate event IDs. More than one variant indicates conflicting values."""
    hot_rows, other_rows = split_hot_keys(
        readings.dropna(subset="event_id"), "event_id"
    )
    return (
        _aggregate_event_ids(other_rows)
        .unionByName(_aggregate_hot_event_ids(hot_rows))
        .filter(F.col("n_rows") > 1)
    )


def late_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each window of the alert topic, report alerts that arrive after it would have closed."""
    return audit_late_alerts(
        timed_alerts(read_table(spark, data_dir, "alert_messages"), "speed")
    )


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much archived data each candidate lateness threshold could drop."""
    return sweep_lateness(read_table(spark, data_dir, "sensor_readings"))


def fast_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cars whose clocks run more than a minute ahead, which closes windows early."""
    return find_fast_clocks(read_table(spark, data_dir, "sensor_readings"))


def repeated_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event IDs in the archive, distinguishing redeliveries from conflicts."""
    return find_duplicate_events(read_table(spark, data_dir, "sensor_readings"))
