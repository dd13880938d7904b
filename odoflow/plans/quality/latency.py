"""Measure event latency through the pipeline to identify each job's outages and backlogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions.times import HOUR, micros_between, period_start
from odoflow.operators.codec import decode
from odoflow.operators.windows import MergeableAggregate, with_running_aggregates
from odoflow.plans.quality.reconciliation import (
    ALERTS,
    CHAIN,
    ENRICHED,
    SENSOR,
    read_pipeline_messages,
)
from odoflow.schemas import SENSOR_EVENT
from odoflow.sources.scratch import materialize

HOPS = {
    "enrichment": (SENSOR, ENRICHED),
    "detection": (ENRICHED, ALERTS),
    "end_to_end": (SENSOR, ALERTS),
}
LATENCY_PERCENTILES = (50, 95, 99)

# Latencies are sorted within log-scale buckets, each about 3 percent wide.
_SLICES_PER_LOG_UNIT = 32


def compute_event_latencies(messages: DataFrame) -> DataFrame:
    """Return `hour_start` and `latency` (whole milliseconds) per event ID and completed hop.

    Only an ID's first delivery to each topic is used, so redeliveries do not affect the result.
    """
    topic = F.col("topic")
    received_at = F.col("received_at")
    first_arrivals = (
        decode(messages, SENSOR_EVENT, ["event_id"])
        .dropna(subset="event_id")
        .groupBy("event_id")
        .agg(*(F.min(F.when(topic == name, received_at)).alias(name) for name in CHAIN))
    )
    hops = (
        F.struct(
            F.lit(hop).alias("hop"),
            period_start(source, HOUR).alias("hour_start"),
            micros_between(source, target).alias("micros"),
        )
        for hop, (source, target) in HOPS.items()
    )
    latency = F.expr("(micros - pmod(micros, 1000)) DIV 1000").alias("latency")
    completed_hops = first_arrivals.select(F.inline(F.array(*hops))).dropna(
        subset="micros"
    )
    return completed_hops.select("hop", "hour_start", latency)


def compute_hourly_latency(messages: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per hop and UTC hour of arrival in its source topic.

    Expects the output of `union_topic_messages`. Percentiles come from a cumulative histogram
    computed in buckets, which avoids sorting an entire hour in one task.
    """
    group_keys = ["hop", "hour_start"]
    count = F.col("count")
    latency = F.col("latency")
    histogram = (
        compute_event_latencies(messages).groupBy(*group_keys, "latency").count()
    )
    cumulative_histogram = with_running_aggregates(
        materialize(histogram, "latencies"),
        group_keys,
        "latency",
        F.floor(F.signum(latency) * F.log1p(F.abs(latency)) * _SLICES_PER_LOG_UNIT),
        before={"faster": MergeableAggregate(F.sum, count)},
        after={"slower": MergeableAggregate(F.sum, count)},
    )
    running_count = F.zeroifnull("faster") + count
    total = running_count + F.zeroifnull("slower")
    percentiles = (
        F.min(F.when(running_count * 100 >= total * percent, latency)).alias(
            f"latency_p{percent}_ms"
        )
        for percent in LATENCY_PERCENTILES
    )
    return cumulative_histogram.groupBy(*group_keys).agg(
        F.sum(count).alias("n_events"),
        *percentiles,
        F.max(latency).alias("maximum_latency_ms"),
    )


def chain_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly latency of archived events through enrichment and alert detection."""
    return compute_hourly_latency(read_pipeline_messages(spark, data_dir))
