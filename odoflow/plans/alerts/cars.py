"""Reports that attribute alerts to cars."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.counters import PEAK_MEASURES
from odoflow.functions.times import HOUR, QUARTER_HOUR, period_start
from odoflow.operators.codec import decode
from odoflow.operators.counting import timed_alerts
from odoflow.operators.lookup import lookup_join
from odoflow.operators.ranking import top_n_per_key
from odoflow.operators.windows import compute_rolling_aggregates
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table


def top_cars_per_hour(alerts: DataFrame, count: int = 5) -> DataFrame:
    """Return the cars with the most alerts per UTC hour, with their share of that hour's alerts."""
    counts = (
        alerts.dropna(subset="car_id")
        .groupBy(period_start("event_time", HOUR).alias("hour_start"), "car_id")
        .agg(F.count("*").alias("n_alerts"))
    )
    counts = materialize(counts, "car-hours")
    totals = counts.groupBy("hour_start").agg(F.sum("n_alerts").alias("total"))
    top_cars = top_n_per_key(
        counts, ["hour_start"], [F.desc("n_alerts"), "car_id"], count, "place"
    )
    share = (F.col("n_alerts") / F.col("total")).alias("hour_share")
    return top_cars.join(totals, "hour_start").select(
        "hour_start", "place", "car_id", "n_alerts", share
    )


def find_peak_alerts(alerts: DataFrame) -> DataFrame:
    """Return each window's maximum speed, gear and rpm, with the earliest alert at each maximum."""
    id_cols = ["event_time", "message_id", "car_id"]
    window_start = period_start("event_time", QUARTER_HOUR).alias("window_start")
    group_cols = ["window_start", "measure"]
    value_counts = (
        alerts.select(window_start, *id_cols, *PEAK_MEASURES)
        .unpivot(["window_start", *id_cols], PEAK_MEASURES, "measure", "peak_value")
        .dropna(subset="peak_value")
        .groupBy(*group_cols, "peak_value")
        .agg(F.count("*").alias("n_at_peak"), F.min(F.struct(*id_cols)).alias("first"))
    )
    return top_n_per_key(
        value_counts, group_cols, [F.desc("peak_value")], 1, "place"
    ).select(
        *group_cols,
        "peak_value",
        "n_at_peak",
        "first.message_id",
        "first.event_time",
        "first.car_id"
    )


def with_rolling_alert_stats(
    alerts: DataFrame, duration: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return each alert with its car's alert count and max speed over the trailing `duration`."""
    key_cols = ["car_id", "event_time"]
    alerts = alerts.dropna(subset="car_id").select("message_id", *key_cols, "speed")
    alerts = materialize(alerts, "alerts")
    per_timestamp = alerts.groupBy(*key_cols).agg(
        F.count("*").alias("n_recent"), F.max("speed").alias("recent_maximum_speed")
    )
    rolling_stats = compute_rolling_aggregates(
        per_timestamp,
        ["car_id"],
        "event_time",
        duration,
        sums=["n_recent"],
        maxima=["recent_maximum_speed"],
    )
    return lookup_join(alerts, rolling_stats, *key_cols).select(
        "message_id", *rolling_stats.columns
    )


def find_heavy_hitter_cars(alerts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every car with at least `min_share` of the alerts, and none with under half of that.

    A frequent-items sketch that tracks m cars has an error below 3.5 / m of all alerts. With
    m = 50 / min_share, that is well within the threshold's margin of min_share / 4 on either side.
    The sketch size is independent of the fleet size.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(50 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col("car_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        alerts.dropna(subset="car_id")
        .agg(sketch.alias("top"), F.count("*").alias("total_alerts"))
        .select(F.inline("top").alias("car_id", "estimated_alerts"), "total_alerts")
        .filter(F.col("estimated_alerts") >= F.col("total_alerts") * (0.75 * min_share))
    )


def top_alerting_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cars with the most alerts per hour in the alert topic."""
    return top_cars_per_hour(
        timed_alerts(read_table(spark, data_dir, "alert_messages"), "car_id")
    )


def window_peak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts and cars that set each window's maximum values."""
    messages = read_table(spark, data_dir, "alert_messages")
    return find_peak_alerts(timed_alerts(messages, "car_id", *PEAK_MEASURES))


def rolling_car_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert with its car's rolling 15-minute alert statistics, for escalation."""
    messages = read_table(spark, data_dir, "alert_messages")
    return with_rolling_alert_stats(timed_alerts(messages, "car_id", "speed"))


def approx_heavy_alert_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter cars in the alert topic, with approximate alert counts."""
    messages = read_table(spark, data_dir, "alert_messages")
    return find_heavy_hitter_cars(decode(messages, schemas.ALERT_EVENT, ["car_id"]))
