"""Stratified sampling of alerts for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions.times import utc_date
from odoflow.operators.counting import timed_alerts
from odoflow.operators.ranking import top_n_per_key
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table


def sample_by_brand_and_day(
    alerts: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` messages per brand and UTC day, with their sampling weights.

    Sampling is without replacement and selects the messages with the lowest seeded hash, so the
    result does not depend on row order or partitioning.
    """
    # Use a struct as the join key so that strata with a null brand still match.
    stratum = F.struct("brand_name", utc_date("event_time").alias("event_date")).alias(
        "stratum"
    )
    population = materialize(alerts.select(stratum, "message_id"), "strata")
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    seeded_hash = F.xxhash64(F.lit(seed), "message_id")
    sampled = top_n_per_key(
        population, ["stratum"], [seeded_hash, "message_id"], sample_size, "draw_no"
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return sampled.join(stratum_sizes, "stratum").select(
        "stratum.*", "draw_no", "message_id", "stratum_size", weight.alias("weight")
    )


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 alerts per brand and day."""
    messages = read_table(spark, data_dir, "alert_messages")
    return sample_by_brand_and_day(timed_alerts(messages, "brand_name"))
