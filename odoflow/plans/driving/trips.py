"""Sessionize each car's readings into trips and speeding episodes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from odoflow.functions.counters import max_aggs, sum_aggs
from odoflow.functions.rules import DEFAULT_RULES, AlertRules
from odoflow.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_index,
    period_start,
    shift_time,
)
from odoflow.operators.points import get_speed_points
from odoflow.operators.spans import SpanMergeRule, points_to_spans, sessionize
from odoflow.operators.windows import (
    TIME_SLICE,
    MergeableAggregate,
    with_running_aggregates,
)
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

TRIP_GAP = timedelta(minutes=5)
EPISODE_GAP = timedelta(seconds=60)


def find_trips(readings: DataFrame, max_gap: timedelta = TRIP_GAP) -> DataFrame:
    """Return each car's trips with distance and maximum speed, splitting at gaps over `max_gap`.

    Distance uses the trapezoidal rule. Each segment is accumulated as an integer (the sum of its
    endpoint speeds times its microseconds), so the result does not depend on summation order.
    """

    def compute_gap_distance(window: WindowSpec) -> dict[str, Column]:
        speed_sum = F.lag("last_speed").over(window) + F.col("first_speed")
        return {
            "travelled": speed_sum * micros_between(F.lag("end").over(window), "start")
        }

    speed_columns = dict.fromkeys(
        ["first_speed", "last_speed", "maximum_speed"], F.col("speed")
    )
    points = get_speed_points(readings).withColumns(
        {"n_points": F.lit(1), "travelled": F.lit(0), **speed_columns}
    )
    measures = [
        *sum_aggs("n_points", "travelled"),
        *max_aggs("maximum_speed"),
        F.min_by("first_speed", "start").alias("first_speed"),
        F.max_by("last_speed", "start").alias("last_speed"),
    ]
    rule = SpanMergeRule(
        ["car_id"], max_gap, measures=measures, bridge=compute_gap_distance
    )
    return sessionize(points_to_spans(points, "event_time"), rule).select(
        "car_id",
        F.col("start").alias("trip_start"),
        F.col("end").alias("trip_end"),
        "n_points",
        "maximum_speed",
        (F.col("travelled") / (2 * to_micros(HOUR))).alias("distance_km"),
    )


def find_speeding_episodes(
    readings: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    max_gap: timedelta = EPISODE_GAP,
) -> DataFrame:
    """Return continuous speeding episodes with their peak speed and when it was first reached."""
    points = get_speed_points(readings).withColumns(
        {
            "is_speeding": rules.speeding(),
            "n_points": F.lit(1),
            "peak_time": F.col("event_time"),
        }
    )
    # Highest speed, then earliest time. A numeric key allows hash aggregation; a struct would
    # force sort aggregation.
    order_key = F.col("speed").cast("decimal(3)") * 2**62 - F.unix_micros("peak_time")
    peak_aggs = [
        *max_aggs("speed"),
        F.max_by("peak_time", order_key).alias("peak_time"),
    ]
    rule = SpanMergeRule(
        ["car_id"], max_gap, ["is_speeding"], sum_aggs("n_points") + peak_aggs
    )
    return sessionize(
        points_to_spans(points, "event_time"), rule, keep=F.col("is_speeding")
    ).select(
        "car_id",
        F.col("start").alias("episode_start"),
        F.col("end").alias("episode_end"),
        "n_points",
        F.col("speed").alias("maximum_speed"),
        "peak_time",
    )


def find_peak_trip_concurrency(trips: DataFrame) -> DataFrame:
    """Return peak trip concurrency, measured at trip starts, for each UTC hour with a start.

    A trip is active from its first reading to its last, inclusive. Concurrency is a running sum
    of start (+1) and end (-1) events, which avoids a self-join.
    """
    boundary_deltas = F.create_map(
        "trip_start", F.lit(1), shift_time("trip_end", timedelta.resolution), F.lit(-1)
    )
    net_deltas = (
        trips.select(F.explode(boundary_deltas).alias("moment", "step"))
        .groupBy("moment")
        .agg(*sum_aggs("step"), F.count_if(F.col("step") > 0).alias("n_started"))
    )
    running_totals = with_running_aggregates(
        materialize(net_deltas, "trip-moments"),
        [],
        "moment",
        period_index("moment", TIME_SLICE),
        before={"n_before": MergeableAggregate(F.sum, F.col("step"))},
    )
    n_active = (F.zeroifnull("n_before") + F.col("step")).alias("trips")
    peak = F.max(F.struct(n_active, (-F.unix_micros("moment")).alias("earliness")))
    return (
        running_totals.filter(F.col("n_started") > 0)
        .groupBy(period_start("moment", HOUR).alias("hour_start"))
        .agg(
            *sum_aggs("n_started"),
            peak["trips"].alias("peak_trips"),
            F.timestamp_micros(-peak["earliness"]).alias("peak_time"),
        )
    )


def car_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips in the archive with their start, end, distance and maximum speed."""
    return find_trips(read_table(spark, data_dir, "sensor_readings"))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all continuous speeding episodes in the archive."""
    return find_speeding_episodes(read_table(spark, data_dir, "sensor_readings"))


def fleet_peak_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip starts and peak concurrent trips for fleet capacity planning."""
    return find_peak_trip_concurrency(car_trips(spark, data_dir))
