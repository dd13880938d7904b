"""Driver scorecards and per-model speed statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoflow.functions.counters import sum_aggs
from odoflow.functions.rules import DEFAULT_RULES, AlertRules, in_normal_range
from odoflow.functions.times import utc_hour
from odoflow.operators.enrich import with_expected_gear, with_model_id
from odoflow.operators.lookup import lookup_join
from odoflow.operators.points import filter_has_car_and_time
from odoflow.operators.windows import MergeableAggregate, with_running_aggregates
from odoflow.plans.enrichment.backfill import enrich_as_of
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

SPEED_PERCENTILES = (50, 85, 99)
_RATE_SLICES = 4096


def count_rule_violations(
    readings: DataFrame, *keys: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Count readings, violations of each rule, and readings that violate any rule, per key."""
    return (
        with_expected_gear(readings)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(rules.speeding()).alias("n_speed"),
            F.count_if(rules.over_revving()).alias("n_rpm"),
            F.count_if(rules.wrong_gear()).alias("n_gear"),
            F.count_if(rules.is_alert()).alias("n_alerts"),
        )
    )


def rank_drivers(counts: DataFrame) -> DataFrame:
    """Aggregate counts per driver and rank by descending alert rate; ties share a rank.

    `counts` is the output of `count_rule_violations` grouped by `driver_id` and `car_id`.
    """
    scores = (
        counts.dropna(subset="driver_id")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("n_cars"),
            *sum_aggs(*counts.drop("driver_id", "car_id").columns),
        )
        .withColumn("alert_rate", F.col("n_alerts") / F.col("n_readings"))
    )
    scores = materialize(scores, "scores")

    # Rank the distinct rates in range buckets to avoid skew when many drivers share a rate.
    ranks = with_running_aggregates(
        scores.groupBy("alert_rate").count(),
        [],
        "alert_rate",
        F.floor(F.col("alert_rate") * _RATE_SLICES),
        after={"n_worse": MergeableAggregate(F.sum, F.col("count"))},
    ).select("alert_rate", (F.zeroifnull("n_worse") + 1).alias("fleet_rank"))
    return lookup_join(scores, ranks, "alert_rate").select(
        *scores.columns, "fleet_rank"
    )


def compute_hourly_speed_stats(
    readings: DataFrame, cars: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact speed percentiles and the speeding share per model and UTC hour of day.

    Both are derived from a histogram with one bin for each of the 200 valid speeds.
    """
    group_keys = ["model_id", "hour_of_day"]
    valid_readings = filter_has_car_and_time(readings).filter(in_normal_range("speed"))
    speeds = valid_readings.select(
        "car_id", utc_hour("event_time").alias("hour_of_day"), "speed"
    )
    histogram = with_model_id(speeds, cars).groupBy(*group_keys, "speed").count()

    running_window = Window.partitionBy(*group_keys).orderBy("speed")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(running_window),
            "total": F.sum("count").over(full_window),
        }
    )
    percentiles = []
    for percent in SPEED_PERCENTILES:
        is_reached = F.col("so_far") * 100 >= F.col("total") * percent
        percentiles.append(
            F.min(F.when(is_reached, F.col("speed"))).alias(f"speed_p{percent}")
        )
    n_speeding = F.sum(F.when(rules.speeding(), F.col("count")).otherwise(0))
    return cumulative.groupBy(*group_keys).agg(
        F.sum("count").alias("n_readings"),
        *percentiles,
        (n_speeding / F.sum("count")).alias("speeding_share"),
    )


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by the fraction of their readings that trigger an alert."""
    car_counts = count_rule_violations(
        read_table(spark, data_dir, "sensor_readings"), "car_id"
    )
    drivers = read_table(spark, data_dir, "cars").select("car_id", "driver_id")
    return rank_drivers(lookup_join(car_counts, drivers, "car_id", hot_keys=()))


def driver_scorecard_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by alert rate, attributing each reading to the car's driver at event time."""
    return rank_drivers(
        count_rule_violations(enrich_as_of(spark, data_dir), "driver_id", "car_id")
    )


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed percentiles and the speeding share per model and hour of day."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return compute_hourly_speed_stats(readings, read_table(spark, data_dir, "cars"))
