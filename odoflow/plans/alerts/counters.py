"""Batch jobs for alert counters: backfills, rollups and spike detection."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from odoflow.functions.counters import (
    COUNTER_INPUTS,
    counter_rollup_aggs,
    max_aggs,
    sum_aggs,
)
from odoflow.functions.rules import DEFAULT_RULES, AlertRules
from odoflow.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    to_micros,
    micros_between,
    period_index,
    period_start,
    shift_time,
)
from odoflow.operators.counting import (
    count_alerts_per_window,
    timed_alerts,
    aggregate_window_counters,
)
from odoflow.operators.enrich import HotCars, join_car_dimensions, with_expected_gear
from odoflow.operators.windows import with_lookback_columns
from odoflow.schemas import CAR_NAME_COLUMNS
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

GRAINS = {"quarter_hour": QUARTER_HOUR, "hour": HOUR, "day": DAY}

CUBE_LEVELS = {
    "brand_model_color": ("brand_name", "model_name", "color_name"),
    "brand_model": ("brand_name", "model_name"),
    "brand_color": ("brand_name", "color_name"),
    "brand": ("brand_name",),
    "color": ("color_name",),
    "all": (),
}

# A spike has at least MIN_SPIKE_ALERTS alerts and exceeds SPIKE_FACTOR times the trailing mean.
MIN_SPIKE_ALERTS = 10
SPIKE_FACTOR = 2
BASELINE_WINDOWS = 8


def count_alerts(
    readings: DataFrame,
    dimensions: Dimensions,
    rules: AlertRules = DEFAULT_RULES,
    hot_cars: HotCars = None,
) -> DataFrame:
    """Detect, enrich and count alerts in one batch or streaming pass, filtering before the join."""
    alerts = with_expected_gear(readings).filter(rules.is_alert())
    return aggregate_window_counters(
        join_car_dimensions(alerts, dimensions, hot_cars=hot_cars)
    )


def roll_up_counters(quarter_hour_counters: DataFrame) -> DataFrame:
    """Roll up quarter-hour counters to every grain in `GRAINS`."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("window_start", duration).alias("window_start"),
            shift_time(period_start("window_start", duration), duration).alias(
                "window_end"
            ),
        )
        for grain, duration in GRAINS.items()
    )
    return (
        quarter_hour_counters.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("period.grain", "period.window_start", "period.window_end")
        .agg(*counter_rollup_aggs())
    )


def build_alert_cube(alerts: DataFrame) -> DataFrame:
    """Compute the alert count, distinct cars and maximum speed at each of the `CUBE_LEVELS`.

    Alerts are pre-aggregated by car ID and name columns before being replicated for each level.
    """
    per_car = alerts.groupBy(*CAR_NAME_COLUMNS, "car_id").agg(
        F.count("*").alias("num_of_rows"), F.max("speed").alias("maximum_speed")
    )
    grouping_sets = (
        F.struct(
            F.lit(level).alias("grouping_level"),
            *(
                F.when(F.lit(name in group_cols), F.col(name)).alias(name)
                for name in CAR_NAME_COLUMNS
            ),
        )
        for level, group_cols in CUBE_LEVELS.items()
    )
    n_cars = F.count_distinct("car_id").alias("n_cars")
    return (
        per_car.select(
            F.inline(F.array(*grouping_sets)), "car_id", "num_of_rows", "maximum_speed"
        )
        .groupBy("grouping_level", *CAR_NAME_COLUMNS)
        .agg(*sum_aggs("num_of_rows"), n_cars, *max_aggs("maximum_speed"))
    )


def flag_spikes(alerts: DataFrame) -> DataFrame:
    """Flag spikes by comparing each window's alert count with the mean of the previous two hours.

    Windows in the first two hours lack enough history, so `baseline` and `is_spike` are null.
    """
    counts = materialize(count_alerts_per_window(alerts), "alert-counts")
    lookback = QUARTER_HOUR * BASELINE_WINDOWS

    def sum_recent_alerts(window: WindowSpec) -> dict[str, Column]:
        period_window = window.orderBy(period_index("window_start", QUARTER_HOUR))
        return {
            "recent": F.sum("num_of_rows").over(
                period_window.rangeBetween(-BASELINE_WINDOWS, -1)
            )
        }

    first_window = counts.agg(F.min("window_start")).scalar()
    has_history = micros_between(first_window, "window_start") >= to_micros(lookback)
    count = F.col("num_of_rows")
    baseline = F.zeroifnull("recent") / BASELINE_WINDOWS
    is_spike = (count >= MIN_SPIKE_ALERTS) & (count > SPIKE_FACTOR * baseline)
    return with_lookback_columns(
        counts, [], "window_start", lookback, sum_recent_alerts
    ).select(
        "window_start",
        count,
        F.when(has_history, baseline).alias("baseline"),
        F.when(has_history, is_spike).alias("is_spike"),
    )


def alert_counters_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 15-minute alert counters from all archived readings, ordered by window."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return count_alerts(readings, Dimensions.load(spark, data_dir)).orderBy(
        "window_start"
    )


def counters_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counters from the alert topic per quarter hour, hour and day."""
    alerts = timed_alerts(
        read_table(spark, data_dir, "alert_messages"), *COUNTER_INPUTS
    )
    return roll_up_counters(aggregate_window_counters(alerts))


def alert_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the alert topic by brand, model and color, with subtotals and a grand total."""
    messages = read_table(spark, data_dir, "alert_messages")
    return build_alert_cube(
        timed_alerts(messages, "car_id", "speed", *CAR_NAME_COLUMNS)
    )


def alert_spike_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alert topic's alerts per window and flag spikes above the recent baseline."""
    return flag_spikes(timed_alerts(read_table(spark, data_dir, "alert_messages")))
