"""Aggregate alert counters by event-time window in batch and streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.counters import (
    COUNT_COLUMNS,
    MAXIMUM_COLUMNS,
    alert_counter_aggs,
)
from odoflow.functions.times import QUARTER_HOUR, format_interval, period_start
from odoflow.operators.codec import decode

COUNTERS_SCHEMA = ", ".join(
    ["window_start timestamp", "window_end timestamp"]
    + [f"{name} bigint" for name in COUNT_COLUMNS]
    + [f"{name} int" for name in MAXIMUM_COLUMNS]
)


def timed_alerts(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode `event_time` and `fields` from alert messages, dropping those with no event time."""
    alerts = decode(
        messages, schemas.ALERT_EVENT, dict.fromkeys(["event_time", *fields])
    )
    return alerts.filter(F.col("event_time").isNotNull())


def count_alerts_per_window(alerts: DataFrame) -> DataFrame:
    """Count the alerts in each non-empty 15-minute tumbling window."""
    window_start = period_start("event_time", QUARTER_HOUR).alias("window_start")
    return alerts.groupBy(window_start).agg(F.count("*").alias("num_of_rows"))


def aggregate_window_counters(
    alerts: DataFrame,
    duration: timedelta = QUARTER_HOUR,
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate counters per non-empty, epoch-aligned window. Set `slide` for sliding windows.

    Partial aggregation reduces each task's rows to one per window before the shuffle, so
    high-volume windows do not cause skew.
    """
    window = F.window(
        "event_time", format_interval(duration), format_interval(slide or duration)
    )
    return (
        alerts.groupBy(window)
        .agg(*alert_counter_aggs())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *COUNT_COLUMNS,
            *MAXIMUM_COLUMNS,
        )
    )
