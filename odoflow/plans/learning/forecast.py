"""Forecast a day's alert counts per 15-minute window from the preceding days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions.times import DAY, QUARTER_HOUR, to_micros, period_index
from odoflow.operators.counting import count_alerts_per_window, timed_alerts
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

SLOTS_PER_DAY = DAY // QUARTER_HOUR

# Half-life of the exponential decay applied to each day's weight.
_HALF_LIFE_DAYS = 14
# Relative volume weight of days whose type (weekday or weekend) differs from the target day's.
_OTHER_DAY_TYPE_WEIGHT = 0.05
# Fraction of a slot's alerts assigned to itself and its neighbours, keyed by slot offset.
_SMOOTHING_KERNEL = {-2: 0.1, -1: 0.2, 0: 0.4, 1: 0.2, 2: 0.1}


def _is_weekend(epoch_day: Column) -> Column:
    return F.weekday(F.date_from_unix_date(epoch_day.cast("int"))) >= 5


def forecast_day(history: DataFrame, epoch_day: int) -> DataFrame:
    """Return `forecast_alerts` per `slot` for `epoch_day` (days since 1970-01-01).

    `history` is the output of `count_alerts_per_window` for earlier days. The forecast is the
    expected daily volume times the slot's typical share of it. All days contribute to the shares;
    the volume is weighted towards recent days of the same type (weekday or weekend).
    """
    day = period_index("window_start", DAY)
    age_days = history.agg(F.max(day)).scalar() - day
    windows = history.select(
        day.alias("day"),
        F.pmod(period_index("window_start", QUARTER_HOUR), F.lit(SLOTS_PER_DAY)).alias(
            "slot"
        ),
        F.pow(0.5, age_days / _HALF_LIFE_DAYS).alias("recency"),
        "num_of_rows",
    )

    recency = F.col("recency")
    count = F.col("num_of_rows")
    is_same_day_type = _is_weekend(F.col("day")) == _is_weekend(F.lit(epoch_day))
    weight = recency * F.when(is_same_day_type, 1.0).otherwise(_OTHER_DAY_TYPE_WEIGHT)
    daily_counts = windows.groupBy("day", "recency").agg(
        F.sum(count).alias("num_of_rows")
    )
    expected_volume = F.sum(weight * count) / F.sum(weight)
    scale_factor = daily_counts.agg(expected_volume / F.sum(recency * count)).first()[0]

    kernel = F.map_from_arrays(
        F.lit(list(_SMOOTHING_KERNEL)), F.lit(list(_SMOOTHING_KERNEL.values()))
    )
    weighted_alerts = F.sum(recency * count * F.col("share"))
    return (
        windows.select("*", F.explode(kernel).alias("offset", "share"))
        .groupBy(
            F.pmod(F.col("slot") + F.col("offset"), F.lit(SLOTS_PER_DAY)).alias("slot")
        )
        .agg((weighted_alerts * F.lit(scale_factor)).alias("forecast_alerts"))
    )


def backtest_last_day(alerts: DataFrame) -> DataFrame:
    """Hold out the last UTC day and return its actual and forecast alerts per 15-minute window."""
    counts = materialize(count_alerts_per_window(alerts), "alert-counts")
    day = period_index("window_start", DAY)
    last_day = counts.agg(F.max(day)).first()[0]
    forecast = forecast_day(counts.filter(day < F.lit(last_day)), last_day)

    slots = alerts.sparkSession.range(0 if last_day is None else SLOTS_PER_DAY).toDF(
        "slot"
    )
    window_index = F.lit(last_day).cast("long") * SLOTS_PER_DAY + F.col("slot")
    return (
        slots.withColumn(
            "window_start", F.timestamp_micros(window_index * to_micros(QUARTER_HOUR))
        )
        .join(counts, "window_start", "left")
        .join(forecast, "slot", "left")
        .select(
            "window_start",
            F.col("num_of_rows").alias("actual_alerts"),
            "forecast_alerts",
        )
        .fillna(0)
    )


def alert_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 15-minute alert forecast on the last day of the alert topic."""
    return backtest_last_day(
        timed_alerts(read_table(spark, data_dir, "alert_messages"))
    )
