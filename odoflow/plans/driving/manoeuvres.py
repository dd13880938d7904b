"""Detect braking, acceleration and gear shifts from a car's consecutive readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions.counters import sum_aggs
from odoflow.functions.rules import in_normal_range
from odoflow.operators.enrich import with_model_id
from odoflow.operators.points import get_max_pair_points, get_speed_points
from odoflow.operators.windows import pair_consecutive_points
from odoflow.sources.tables import read_table

HARSH_THRESHOLD_KMH = 30
HARSH_MAX_GAP = timedelta(seconds=10)
SHIFT_MAX_GAP = timedelta(seconds=60)


def find_harsh_speed_changes(
    readings: DataFrame,
    threshold_kmh: int = HARSH_THRESHOLD_KMH,
    max_gap: timedelta = HARSH_MAX_GAP,
) -> DataFrame:
    """Find speed changes over `threshold_kmh` between consecutive points at most `max_gap` apart."""
    pairs = pair_consecutive_points(
        get_speed_points(readings), ["car_id"], "event_time", max_gap, "speed"
    )
    speed_delta = F.col("speed") - F.col("previous_speed")
    kind = F.when(speed_delta < 0, "braking").otherwise("acceleration").alias("kind")
    return pairs.filter(F.abs(speed_delta) > threshold_kmh).select(
        "car_id", "event_time", "speed", "previous_time", "previous_speed", kind
    )


def summarize_shifts_by_model(
    readings: DataFrame, cars: DataFrame, max_gap: timedelta = SHIFT_MAX_GAP
) -> DataFrame:
    """Compute the shift count, car count and mean pre-shift rpm per model and gear transition."""
    points = get_max_pair_points(
        readings.filter(in_normal_range("gear", "rpm")), "gear", "rpm"
    )
    per_car = (
        pair_consecutive_points(
            points, ["car_id"], "event_time", max_gap, "gear", "rpm"
        )
        .withColumnsRenamed({"previous_gear": "from_gear", "gear": "to_gear"})
        .filter(F.col("from_gear") != F.col("to_gear"))
        .groupBy("car_id", "from_gear", "to_gear")
        .agg(F.count("*").alias("n_shifts"), F.sum("previous_rpm").alias("rpm_total"))
    )
    return (
        with_model_id(per_car, cars, hot_cars=())
        .groupBy("model_id", "from_gear", "to_gear")
        .agg(
            *sum_aggs("n_shifts"),
            F.count("*").alias("n_cars"),
            (F.sum("rpm_total") / F.sum("n_shifts")).alias("mean_rpm_before"),
        )
    )


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find harsh braking and acceleration: a change of more than 30 km/h within 10 seconds."""
    return find_harsh_speed_changes(read_table(spark, data_dir, "sensor_readings"))


def gear_shift_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gear shifts per model, with the mean rpm before the shift."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return summarize_shifts_by_model(readings, read_table(spark, data_dir, "cars"))
