"""Predict from a car's driving history whether it will speed on its next active day."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoflow.functions.rules import DEFAULT_RULES, AlertRules, in_normal_range
from odoflow.functions.times import DAY, period_index
from odoflow.operators.points import filter_has_car_and_time
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table


def build_daily_examples(
    readings: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Build one example per car and active day, excluding each car's first day.

    The label is `sped`, and `features` are computed from prior days only.
    """
    daily_stats = (
        filter_has_car_and_time(readings)
        .filter(in_normal_range("speed"))
        .groupBy("car_id", period_index("event_time", DAY).alias("day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(rules.speeding()).alias("n_speeding"),
            F.sum("speed").alias("speed_total"),
            F.max("speed").alias("top_speed"),
        )
    )
    daily_stats = materialize(daily_stats, "car-days")
    last_day = F.lit(daily_stats.agg(F.max("day")).first()[0])

    prior_days = (
        Window.partitionBy("car_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sped = F.col("n_speeding") > 0
    n_readings = F.sum("n_readings").over(prior_days)
    speeding_share = F.sum("n_speeding").over(prior_days) / n_readings
    features = F.array(
        F.sqrt(speeding_share),
        F.avg(sped.cast("int")).over(prior_days),
        F.sum("speed_total").over(prior_days) / n_readings,
        F.max("top_speed").over(prior_days),
        F.log(F.avg("n_readings").over(prior_days)),
    )
    return daily_stats.select(
        "car_id",
        (F.col("day") == last_day).alias("is_last_day"),
        speeding_share.alias("prior_speeding_share"),
        sped.alias("sped"),
        features.alias("features"),
    ).dropna(subset="prior_speeding_share")


def score_last_day(examples: DataFrame) -> DataFrame:
    """Predict the last day's `risk` with a logistic regression trained on prior days.

    Expects the output of `build_daily_examples`. If the training data does not contain both
    classes, the risk falls back to the car's historical share of speeding readings.
    """
    examples = examples.withColumns(
        {"features": array_to_vector("features"), "label": F.col("sped").cast("double")}
    )
    training = examples.filter(~F.col("is_last_day"))
    held_out = examples.filter("is_last_day")
    if training.select("label").distinct().count() < 2:
        scored = held_out.withColumn("risk", F.col("prior_speeding_share"))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
        scored = model.transform(held_out).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select("car_id", "prior_speeding_share", "sped", "risk")


def speeding_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's predicted speeding risk and actual outcome for the archive's last day."""
    return score_last_day(
        build_daily_examples(read_table(spark, data_dir, "sensor_readings"))
    )
