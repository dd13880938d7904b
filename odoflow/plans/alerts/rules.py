"""Apply the alert rules to archived readings and evaluate the rules themselves."""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.rules import DEFAULT_RULES, MEASURES, AlertRules, expected_gear
from odoflow.operators.codec import decode
from odoflow.operators.enrich import (
    select_model_names,
    with_expected_gear,
    with_model_id,
)
from odoflow.operators.lookup import lookup_join
from odoflow.sources.tables import read_table

CANDIDATE_RULES = tuple(
    AlertRules(*thresholds)
    for thresholds in product((100, 120, 140), (5000, 6000, 7000), (0, 1))
)


def tag_alerts(readings: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Return the readings that violate any rule, with one outcome column per rule."""
    outcomes = (
        condition.alias(f"{name}_rule") for name, condition in rules.by_name().items()
    )
    alerts = with_expected_gear(readings).filter(rules.is_alert())
    return alerts.select(*schemas.SENSOR_EVENT.names, "expected_gear", *outcomes)


def count_rule_outcomes(
    messages: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Count enriched messages per combination of rule outcomes (fired, clear or unknown)."""
    outcomes = (
        F.when(condition, "fired")
        .when(~condition, "clear")
        .otherwise("unknown")
        .alias(f"{name}_rule")
        for name, condition in rules.by_name().items()
    )
    counts = (
        decode(messages, schemas.ALERT_EVENT, [*MEASURES, "expected_gear"])
        .groupBy(*outcomes, rules.is_alert().eqNullSafe(True).alias("is_alert"))
        .agg(F.count("*").alias("n_messages"))
    )
    # An unpartitioned window is safe: three rules with three outcomes each give at most 27 rows.
    total = F.sum("n_messages").over(Window.partitionBy())
    return counts.withColumn("message_share", F.col("n_messages") / total)


def sweep_rules(
    readings: DataFrame, candidates: Sequence[AlertRules] = CANDIDATE_RULES
) -> DataFrame:
    """Count the alerts and cars that each set of thresholds would flag, in a single scan."""
    rules_by_col = {f"n_{index}": rules for index, rules in enumerate(candidates)}
    per_car = (
        with_expected_gear(readings)
        .groupBy("car_id")
        .agg(
            *(
                F.count_if(rules.is_alert()).alias(name)
                for name, rules in rules_by_col.items()
            )
        )
    )
    results = (
        F.struct(
            *(
                F.lit(value).alias(threshold_name)
                for threshold_name, value in asdict(rules).items()
            ),
            F.zeroifnull(F.sum(name)).alias("n_alerts"),
            F.count(F.when(F.col(name) > 0, F.col("car_id"))).alias("n_cars"),
        )
        for name, rules in rules_by_col.items()
    )
    return per_car.agg(F.array(*results).alias("results")).select(F.inline("results"))


def build_gear_matrix(
    readings: DataFrame, cars: DataFrame, car_models: DataFrame
) -> DataFrame:
    """Compute the distribution of actual gears for each model and expected gear."""
    gear_counts = (
        with_model_id(readings.dropna(subset=["speed", "gear"]), cars)
        .groupBy("model_id", expected_gear().cast("int").alias("expected_gear"), "gear")
        .agg(F.count("*").alias("n_readings"))
    )
    total = F.sum("n_readings").over(Window.partitionBy("model_id", "expected_gear"))
    shares = gear_counts.withColumn("gear_share", F.col("n_readings") / total)
    enriched = lookup_join(shares, select_model_names(car_models), "model_id")
    return enriched.select("model_id", "brand_name", "model_name", *shares.columns[1:])


def alerts_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts in the archive, tagged with the rules they violate."""
    return tag_alerts(read_table(spark, data_dir, "sensor_readings"))


def rule_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often rules overlap or have an unknown outcome in the enriched topic."""
    return count_rule_outcomes(read_table(spark, data_dir, "enriched_messages"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 18 combinations of speed limit, rpm limit and gear tolerance on the archive."""
    return sweep_rules(read_table(spark, data_dir, "sensor_readings"))


def gear_mismatch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected gears per model to show where the gear rule fits poorly."""
    table_names = ("sensor_readings", "cars", "car_models")
    return build_gear_matrix(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
