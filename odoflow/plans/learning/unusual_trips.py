"""Detect anomalous trips by comparing each trip with its car's baseline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from odoflow.functions.counters import max_aggs, sum_aggs
from odoflow.functions.rules import KMH_PER_GEAR, MEASURES, in_normal_range
from odoflow.operators.lookup import lookup_join
from odoflow.operators.points import filter_has_car_and_time
from odoflow.operators.spans import SpanMergeRule, points_to_spans, sessionize
from odoflow.plans.driving.trips import TRIP_GAP
from odoflow.plans.learning.gear_lines import (
    MODEL_GEAR_KEYS,
    engine_readings,
    fit_gear_ratios,
    rpm_residual,
)
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

# Feature name -> (suspected cause of an anomaly, standard deviation floor).
TRIP_FEATURES = {
    "mean_speed": ("other_driver", 2.0),
    "speed_step": ("other_driver", 1.0),
    "gear_bias": ("other_driver", 0.05),
    "rpm_offset": ("fault", 50.0),
    "frozen_share": ("fault", 0.05),
    "unreadable_share": ("fault", 0.05),
}
ANOMALY_THRESHOLD = 4.0

# Prior weight, in trips, of the fleet's pooled within-car variance in each car's variance estimate.
_FLEET_PRIOR_TRIPS = 4
# Trips with fewer points get a proportionally lower baseline weight and higher expected variance.
_FULL_TRIP_POINTS = 8


def _step_metrics(window: WindowSpec) -> dict[str, Column]:
    """Return trip metric increments between consecutive points, or zeros if either is invalid."""
    speed_change, rpm_change = (
        F.col(f"first_{name}") - F.lag(f"last_{name}").over(window)
        for name in ("speed", "rpm")
    )
    metrics = {
        "n_steps": speed_change.isNotNull(),
        "step_total": F.abs(speed_change),
        "n_frozen": (speed_change == 0)
        & (rpm_change == 0)
        & (F.col("first_speed") > 0),
    }
    return {name: F.zeroifnull(metric.cast("int")) for name, metric in metrics.items()}


def extract_trip_features(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Compute `TRIP_FEATURES` for trips of any length; features with insufficient data are null.

    `speed_step` is the mean absolute speed change between points, `gear_bias` the mean of actual
    minus expected gear, and `rpm_offset` the mean rpm residual from the regression line for the
    car model and gear. Unregistered cars have no model, so their `rpm_offset` is null.
    """
    gear_ratios = materialize(
        fit_gear_ratios(engine_readings(readings, cars)), "gear-lines"
    )
    deduplicated = (
        filter_has_car_and_time(readings)
        .groupBy("car_id", "event_time")
        .agg(*max_aggs(*MEASURES))
    )
    points = lookup_join(
        deduplicated, cars.select("car_id", "model_id"), "car_id", how="left"
    )
    points = lookup_join(points, gear_ratios, *MODEL_GEAR_KEYS, how="left")

    is_valid = in_normal_range(*MEASURES).eqNullSafe(True)
    metrics = {
        "n_points": F.lit(1),
        "n_readable": is_valid.cast("int"),
        "n_on_line": (is_valid & F.col("slope").isNotNull()).cast("int"),
        "speed_total": F.when(is_valid, F.col("speed")),
        "gear_total": F.when(is_valid, F.col("gear")),
        "offset_total": F.when(is_valid, rpm_residual()),
        **dict.fromkeys(["n_steps", "step_total", "n_frozen"], F.lit(0)),
    }
    measures = sum_aggs(*metrics)
    for name in ("speed", "rpm"):
        for prefix, agg_func in (("first", F.min_by), ("last", F.max_by)):
            metrics[f"{prefix}_{name}"] = F.when(is_valid, F.col(name))
            measures.append(
                agg_func(f"{prefix}_{name}", "start").alias(f"{prefix}_{name}")
            )

    trips = sessionize(
        points_to_spans(points.withColumns(metrics), "event_time"),
        SpanMergeRule(["car_id"], TRIP_GAP, measures=measures, bridge=_step_metrics),
    )
    total_gear_bias = F.col("gear_total") - F.col("speed_total") / KMH_PER_GEAR
    return trips.select(
        "car_id",
        F.col("start").alias("trip_start"),
        F.col("end").alias("trip_end"),
        "n_points",
        F.try_divide("speed_total", "n_readable").alias("mean_speed"),
        F.try_divide("step_total", "n_steps").alias("speed_step"),
        F.try_divide(total_gear_bias, "n_readable").alias("gear_bias"),
        F.try_divide("offset_total", "n_on_line").alias("rpm_offset"),
        F.try_divide("n_frozen", "n_steps").alias("frozen_share"),
        (1 - F.col("n_readable") / F.col("n_points")).alias("unreadable_share"),
    )


class _FeatureStats(NamedTuple):
    """A feature's fleet-wide mean, within-car variance and between-car variance."""

    mean: float
    within: float
    between: float


def _weighted_moments(trait: str) -> Column:
    value, weight = F.col(trait), F.col("weight")
    return F.struct(
        F.count(value).alias("trips"),
        F.sum(F.when(value.isNotNull(), weight)).alias("n"),
        F.sum(weight * value).alias("sum"),
        F.sum(weight * value * value).alias("squares"),
    ).alias(f"{trait}_moments")


def _compute_fleet_stats(baselines: DataFrame) -> list[_FeatureStats]:
    def build_stats_agg(trait: str) -> Column:
        moments = F.col(f"{trait}_moments")
        mean, mean_sq = (
            F.try_divide(F.sum(moments[m]), F.sum(moments["n"]))
            for m in ("sum", "squares")
        )
        sum_sq_dev = F.sum(
            moments["squares"] - moments["sum"] * moments["sum"] / moments["n"]
        )
        dof = F.sum(F.greatest(moments["trips"] - 1, F.lit(0)))
        total_var = mean_sq - mean * mean
        within_var = F.coalesce(F.try_divide(sum_sq_dev, dof), total_var)
        min_var = F.lit(TRIP_FEATURES[trait][1] ** 2 / 100)
        variances = (
            F.greatest(var, min_var) for var in (within_var, total_var - within_var)
        )
        return F.array(F.zeroifnull(mean), *variances)

    return [
        _FeatureStats(*stats)
        for stats in baselines.agg(*map(build_stats_agg, TRIP_FEATURES)).first()
    ]


def _leave_one_out_z_score(trait: str, fleet_stats: _FeatureStats) -> Column:
    """Return a feature's absolute z-score relative to the car's other trips.

    Each trip is excluded from its own baseline, so a single outlier cannot mask itself. Shrinkage
    toward the fleet statistics is stronger with fewer other trips and lower between-car variance.
    """
    value = F.col(trait)
    weight = F.col("weight")
    moments = F.col(f"{trait}_moments")
    n = moments["n"] - weight
    total = moments["sum"] - weight * value
    prior_weight = fleet_stats.within / fleet_stats.between
    mean = (total + prior_weight * fleet_stats.mean) / (n + prior_weight)

    sum_sq_dev = (
        moments["squares"] - weight * value * value - F.try_divide(total * total, n)
    )
    pooled_sum_sq = (
        F.greatest(sum_sq_dev, F.lit(0)) + _FLEET_PRIOR_TRIPS * fleet_stats.within
    )
    within_var = pooled_sum_sq / (F.greatest(n - 1, F.lit(0)) + _FLEET_PRIOR_TRIPS)
    variance = (
        within_var + TRIP_FEATURES[trait][1] ** 2
    ) / weight + fleet_stats.within / (n + prior_weight)
    return F.abs(value - mean) / F.sqrt(variance)


def score_trips(trips: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each trip by its highest feature z-score and label anomalies with a suspected cause.

    Expects the output of `extract_trip_features`.
    """
    columns = trips.columns
    weight = F.least(F.col("n_points") / _FULL_TRIP_POINTS, F.lit(1))
    trips = materialize(trips, "trips").withColumn("weight", weight)
    baselines = materialize(
        trips.groupBy("car_id").agg(*map(_weighted_moments, TRIP_FEATURES)), "baselines"
    )
    feature_scores = (
        F.struct(
            _leave_one_out_z_score(name, fleet_stats).alias("score"),
            F.lit(name).alias("trait"),
            F.lit(TRIP_FEATURES[name][0]).alias("suspect"),
        )
        for name, fleet_stats in zip(TRIP_FEATURES, _compute_fleet_stats(baselines))
    )
    is_unusual = F.col("top.score") > threshold
    return (
        lookup_join(trips, baselines, "car_id")
        .withColumn("top", F.greatest(*feature_scores))
        .select(
            *columns,
            "top.score",
            "top.trait",
            is_unusual.alias("is_unusual"),
            F.when(is_unusual, F.col("top.suspect")).alias("suspect"),
        )
    )


def unusual_trip_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all trips and flag anomalies that suggest a fault or a different driver."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return score_trips(
        extract_trip_features(readings, read_table(spark, data_dir, "cars"))
    )
