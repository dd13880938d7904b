"""Predict the gear from car model, speed and rpm to improve on the speed-only rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions.rules import (
    MEASURES,
    NORMAL_RANGES,
    expected_gear,
    in_normal_range,
)
from odoflow.functions.times import DAY, period_index
from odoflow.operators.enrich import with_model_id
from odoflow.operators.lookup import lookup_join
from odoflow.plans.learning.gear_lines import (
    MODEL_GEAR_KEYS,
    engine_readings,
    fit_linear_regressions,
    aggregate_rpm_by_speed,
    squared_mahalanobis_distance,
)
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

# Degrees of freedom of each gear's Student's t-distribution; low values are robust to outliers.
_TAIL_DEGREES_OF_FREEDOM = 4
# Prior standard deviations, and their weight as a pseudo-count of readings.
_PRIOR_SPREADS = {"speed_spread": 15.0, "rmse": 150.0}
_PRIOR_READINGS = 3


def train_gear_model(readings: DataFrame) -> DataFrame:
    """Fit a weighted speed and rpm distribution per car model and gear for discriminant analysis.

    Rows with a null `model_id` are fleet-wide fallbacks. Their weight equals a few readings, so
    they only matter for models and gears with little or no training data. A gear observed at a
    single speed (e.g. idling) gets zero slope, its mean rpm as intercept and the prior spreads.
    """
    model_id_or_null = F.explode(F.array("model_id", F.lit(None)))
    fits = fit_linear_regressions(
        aggregate_rpm_by_speed(readings).withColumn("model_id", model_id_or_null),
        *MODEL_GEAR_KEYS
    )
    n = F.col("n_readings")
    regularized_spreads = {
        name: F.sqrt(
            (n * F.col(name) ** 2 + _PRIOR_READINGS * prior**2) / (n + _PRIOR_READINGS)
        )
        for name, prior in _PRIOR_SPREADS.items()
    }
    weight = F.when(F.col("model_id").isNull(), _PRIOR_READINGS).otherwise(n)
    defaults = {"slope": 0.0, "intercept": F.col("mean_rpm"), **_PRIOR_SPREADS}
    has_single_speed = F.col("n_speeds") == 1
    model = materialize(fits, "gear-model").withColumns(
        {
            name: F.when(has_single_speed, value).otherwise(F.col(name))
            for name, value in defaults.items()
        }
    )
    return model.withColumns({"weight": weight, **regularized_spreads})


def predict_gears(inputs: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_gear` to distinct rows with `model_id`, `speed` and `rpm`.

    Falls back to the speed-only rule if `model` is empty.
    """
    parameters = ["weight", "mean_speed", "speed_spread", "slope", "intercept", "rmse"]
    # Each list has at most one entry per gear.
    fits_agg = F.collect_list(F.struct(F.col("gear").alias("candidate"), *parameters))
    fleet_fits = model.filter(F.col("model_id").isNull()).agg(fits_agg).scalar()
    per_model_fits = model.groupBy("model_id").agg(fits_agg.alias("own_lines"))
    candidates = F.concat(F.coalesce("own_lines", F.array()), fleet_fits)

    log_peak_density = F.log(F.col("weight") / (F.col("speed_spread") * F.col("rmse")))
    log_score = log_peak_density - (_TAIL_DEGREES_OF_FREEDOM + 2) / 2 * F.log1p(
        squared_mahalanobis_distance() / _TAIL_DEGREES_OF_FREEDOM
    )
    best_gear = F.max_by("candidate", log_score)
    fallback_gear = F.least(
        expected_gear().cast("int"), F.lit(NORMAL_RANGES["gear"][1])
    )
    return (
        lookup_join(inputs, per_model_fits, "model_id", how="left")
        .select(*inputs.columns, F.inline_outer(candidates))
        .groupBy(*inputs.columns)
        .agg(F.coalesce(best_gear, fallback_gear).alias("predicted_gear"))
    )


def predict_last_day(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Train on all but the last UTC event day, then predict gears for its distinct readings."""
    day = period_index("event_time", DAY)
    by_car = readings.filter(in_normal_range(*MEASURES)).groupBy("car_id")
    last_day_per_car = with_model_id(
        by_car.agg(F.max(day).alias("day")), cars, hot_cars=()
    )
    last_day = F.lit(last_day_per_car.dropna().agg(F.max("day")).first()[0])

    model = train_gear_model(engine_readings(readings.filter(day < last_day), cars))
    held_out = (
        engine_readings(readings.filter(day == last_day), cars)
        .groupBy("model_id", *MEASURES)
        .agg(
            F.count("*").alias("n_readings"),
            expected_gear().cast("int").alias("rule_gear"),
        )
    )
    return predict_gears(held_out, model)


def gear_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual, rule-based and predicted gears for the last day."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return predict_last_day(readings, read_table(spark, data_dir, "cars"))
