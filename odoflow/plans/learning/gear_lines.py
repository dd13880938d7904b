"""Linear regression of rpm on speed per model and gear, and anomaly detection based on it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.exact import INTEGER_DECIMAL_TYPE, product_difference
from odoflow.functions.rules import MEASURES, in_normal_range
from odoflow.operators.enrich import with_model_id
from odoflow.operators.lookup import lookup_join
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

MODEL_GEAR_KEYS = ("model_id", "gear")
MIN_READINGS = 30
MIN_DISTINCT_SPEEDS = 3
ANOMALY_THRESHOLD = 14

# Squared rpm is split into high and low halves of this many bits, which are summed separately.
# A direct sum would overflow a bigint in a group of 10^11 readings.
_HALF_BITS = 13


def engine_readings(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Add `model_id` to readings with in-range speed, rpm and gear, dropping rows without one."""
    return with_model_id(readings.filter(in_normal_range(*MEASURES)), cars).dropna(
        subset="model_id"
    )


def aggregate_rpm_by_speed(readings: DataFrame) -> DataFrame:
    """Compute exact sufficient statistics for the rpm regression per model, gear and speed."""
    rpm_squared = F.col("rpm") * F.col("rpm")
    high_bits_sum = F.sum(F.shiftright(rpm_squared, _HALF_BITS)).cast(
        INTEGER_DECIMAL_TYPE
    )
    low_bits_sum = F.sum(rpm_squared.bitwiseAND(2**_HALF_BITS - 1))
    return readings.groupBy(*MODEL_GEAR_KEYS, "speed").agg(
        F.count("*").cast(INTEGER_DECIMAL_TYPE).alias("n"),
        F.sum("rpm").cast(INTEGER_DECIMAL_TYPE).alias("y"),
        (high_bits_sum * 2**_HALF_BITS + low_bits_sum).alias("yy"),
    )


def fit_linear_regressions(rpm_stats: DataFrame, *keys: str) -> DataFrame:
    """Fit a least-squares regression of rpm (y) on speed (x) for each key.

    `rpm_stats` is the output of `aggregate_rpm_by_speed`. Moments stay integers until the last
    step, so `rmse` is exactly 0 for collinear points and the result does not depend on
    partitioning. `slope`, `intercept` and `rmse` are null for groups with one distinct speed.
    """
    n, x, y, speed = map(F.col, ("n", "x", "y", "speed"))
    sums = rpm_stats.groupBy(*keys).agg(
        F.count_distinct(speed).alias("n_speeds"),
        F.sum(n).alias("n"),
        F.sum(n * speed).alias("x"),
        F.sum(y).alias("y"),
        F.sum(n * speed * speed).alias("xx"),
        F.sum(y * speed).alias("xy"),
        F.sum("yy").alias("yy"),
    )
    centred_sums = sums.withColumns(
        {
            "xx": n * F.col("xx") - x * x,
            "xy": n * F.col("xy") - x * y,
            "yy": n * F.col("yy") - y * y,
        }
    ).withColumn("determinant", product_difference("xx", "yy", "xy", "xy"))

    n, x, y, xx, xy = (
        F.col(name).cast("double") for name in ("n", "x", "y", "xx", "xy")
    )
    slope = F.try_divide(xy, xx)
    return centred_sums.select(
        *keys,
        F.col("n").cast("long").alias("n_readings"),
        "n_speeds",
        (x / n).alias("mean_speed"),
        (y / n).alias("mean_rpm"),
        (F.sqrt(xx) / n).alias("speed_spread"),
        slope.alias("slope"),
        ((y - slope * x) / n).alias("intercept"),
        (F.sqrt(F.try_divide("determinant", xx)) / n).alias("rmse"),
    )


def rpm_residual() -> Column:
    """Return `rpm` minus the value predicted by the `slope` and `intercept` columns."""
    return F.col("rpm") - (F.col("intercept") + F.col("slope") * F.col("speed"))


def squared_mahalanobis_distance() -> Column:
    """Return a reading's squared Mahalanobis distance from the mean of its joined regression.

    Speed and the rpm residual are uncorrelated, so this is the sum of their squared z-scores.
    """
    speed_z = (F.col("speed") - F.col("mean_speed")) / F.col("speed_spread")
    residual_z = rpm_residual() / F.col("rmse")
    return speed_z * speed_z + residual_z * residual_z


def fit_gear_ratios(readings: DataFrame) -> DataFrame:
    """Regress rpm on speed per model and gear; the fit is null for groups with too little data.

    `readings` is the output of `engine_readings`.
    """
    has_enough_data = (F.col("n_readings") >= MIN_READINGS) & (
        F.col("n_speeds") >= MIN_DISTINCT_SPEEDS
    )
    fit_columns = (
        F.when(has_enough_data, F.col(name)).alias(name)
        for name in ("slope", "intercept", "rmse")
    )
    return fit_linear_regressions(
        aggregate_rpm_by_speed(readings), *MODEL_GEAR_KEYS
    ).select(*MODEL_GEAR_KEYS, "n_readings", *fit_columns)


def detect_anomalies(
    readings: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return readings whose combination of speed and rpm is an outlier for their model and gear.

    `readings` is the output of `engine_readings`.
    """
    fits = materialize(
        fit_linear_regressions(aggregate_rpm_by_speed(readings), *MODEL_GEAR_KEYS),
        "gear-lines",
    )
    valid_fits = fits.filter(
        (F.col("n_readings") >= MIN_READINGS) & (F.col("rmse") > 0)
    )
    return (
        lookup_join(readings, valid_fits, *MODEL_GEAR_KEYS)
        .select(
            *schemas.SENSOR_EVENT.names,
            "model_id",
            squared_mahalanobis_distance().alias("score"),
        )
        .filter(F.col("score") > threshold)
    )


def _read_engine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "sensor_readings")
    return engine_readings(readings, read_table(spark, data_dir, "cars"))


def rpm_speed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's gear ratios by regressing rpm on speed in each gear."""
    return fit_gear_ratios(_read_engine_readings(spark, data_dir))


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived readings whose speed and rpm are jointly anomalous for the model and gear."""
    return detect_anomalies(_read_engine_readings(spark, data_dir))
