"""Reconcile the streaming pipeline's topics and republish missing messages.

The broker assigns a new message ID on every hop, and an event can be serialized in many ways.
Messages are therefore compared on their six sensor fields, with time truncated to milliseconds.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.counters import sum_aggs
from odoflow.functions.rules import DEFAULT_RULES, AlertRules
from odoflow.functions.times import QUARTER_HOUR, period_start
from odoflow.operators.codec import decode, encode_payload
from odoflow.operators.enrich import enrich
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.scratch import materialize, new_table_path, scratch_scope
from odoflow.sources.tables import read_table, replace_table
from odoflow.sources.topics import FolderTopic, Topic

SENSOR, ENRICHED, ALERTS = CHAIN = ("sensor_messages", "enriched_log", "alert_log")
DELIVERY_COUNTS = ("n_expected", "n_found", "n_missing", "n_repeated", "n_unexpected")

# Missing copies of a message are regenerated in chunks of this size.
_CHUNK_SIZE = 10_000


def union_topic_messages(
    sensor: DataFrame, enriched: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Union the messages from the pipeline's three topics, tagging each with its `topic`."""
    logs = zip(CHAIN, (sensor, enriched, alerts))
    tagged = (
        log.select(F.lit(name).alias("topic"), *schemas.MESSAGE.names)
        for name, log in logs
    )
    return reduce(DataFrame.unionByName, tagged)


def read_pipeline_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the archived sensor topic and its two downstream logs."""
    return union_topic_messages(*(read_table(spark, data_dir, name) for name in CHAIN))


def count_event_deliveries(
    messages: DataFrame, dimensions: Dimensions, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct event, enriched, with its delivery counts per downstream topic.

    Expects the output of `union_topic_messages`. One aggregation covers all three topics, so
    duplicates are combined map-side before the only shuffle.
    """
    truncated_time = period_start("event_time", timedelta(milliseconds=1))
    events = (
        decode(messages, schemas.SENSOR_EVENT)
        .withColumn("event_time", truncated_time)
        .groupBy(schemas.SENSOR_EVENT.names)
        .agg(*(F.count_if(F.col("topic") == name).alias(name) for name in CHAIN))
    )
    is_matched = F.col("unmatched_reason").isNull()
    topic_counts = (
        F.struct(
            F.lit(topic).alias("topic"),
            F.when(is_expected, F.col(SENSOR)).otherwise(0).alias("n_expected"),
            F.col(topic).alias("n_found"),
        )
        for topic, is_expected in {
            ENRICHED: is_matched,
            ALERTS: is_matched & rules.is_alert(),
        }.items()
    )
    n_expected = F.col("n_expected")
    n_found = F.col("n_found")
    n_extra = F.greatest(n_found - n_expected, F.lit(0))
    return (
        enrich(events, dimensions, keep_unmatched=True)
        .select(*schemas.ENRICHED_EVENT.names, F.inline(F.array(*topic_counts)))
        .filter(n_expected + n_found > 0)
        .withColumns(
            {
                "n_missing": F.greatest(n_expected - n_found, F.lit(0)),
                "n_repeated": F.when(n_expected > 0, n_extra).otherwise(0),
                "n_unexpected": F.when(n_expected == 0, n_extra).otherwise(0),
            }
        )
    )


def reconcile_topics(
    messages: DataFrame, dimensions: Dimensions, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Count missing, duplicate and unexpected messages per topic and 15-minute event-time window.

    Delivery was at-least-once where `n_missing` is 0, and exactly-once if `n_repeated` is also 0.
    """
    window_start = period_start("event_time", QUARTER_HOUR).alias("window_start")
    delivery_counts = count_event_deliveries(messages, dimensions, rules)
    return delivery_counts.groupBy("topic", window_start).agg(
        *sum_aggs(*DELIVERY_COUNTS)
    )


def repair_topics(
    sensor: DataFrame,
    enriched: Topic,
    alerts: Topic,
    dimensions: Dimensions,
    rules: AlertRules = DEFAULT_RULES,
) -> Mapping[str, int]:
    """Append missing messages to the enriched and alert topics and return the count per topic.

    Existing messages are not modified, so an interrupted repair can safely be rerun. Run it only
    while the pipeline is stopped or caught up, because in-flight messages count as missing.
    """
    spark, sent_counts = sensor.sparkSession, {}
    messages = union_topic_messages(sensor, enriched.read(spark), alerts.read(spark))
    targets = {
        ENRICHED: (enriched, schemas.ENRICHED_EVENT),
        ALERTS: (alerts, schemas.ALERT_EVENT),
    }
    with scratch_scope():
        missing = count_event_deliveries(messages, dimensions, rules).filter(
            F.col("n_missing") > 0
        )
        n_remaining = F.explode(F.sequence("n_missing", F.lit(1), F.lit(-_CHUNK_SIZE)))
        chunks = missing.withColumn("n", n_remaining).withColumn(
            "n", F.least("n", F.lit(_CHUNK_SIZE))
        )
        chunks = materialize(chunks, "lost-messages")
        for name, (topic, schema) in targets.items():
            topic_chunks = chunks.filter(F.col("topic") == name)
            copies = topic_chunks.withColumn(
                "copy", F.explode(F.sequence(F.lit(1), "n"))
            )
            sent_counts[name] = copies.count()
            if sent_counts[name]:
                topic.append(copies.select(encode_payload(*schema.names)))
    return sent_counts


def topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and unexpected enriched and alert messages per 15-minute window."""
    return reconcile_topics(
        read_pipeline_messages(spark, data_dir), Dimensions.load(spark, data_dir)
    )


def topic_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair copies of the enriched and alert logs and return the appended messages, decoded."""
    logs = {name: read_table(spark, data_dir, name) for name in (ENRICHED, ALERTS)}
    topic_copies = {name: FolderTopic(new_table_path(spark, name)) for name in logs}
    for name, log in logs.items():
        replace_table(log, topic_copies[name].path)
    sensor = read_table(spark, data_dir, SENSOR)
    repair_topics(sensor, *topic_copies.values(), Dimensions.load(spark, data_dir))

    def read_appended(name: str) -> DataFrame:
        last_id = logs[name].agg(F.coalesce(F.max("message_id"), F.lit(-1))).first()[0]
        new_messages = (
            topic_copies[name].read(spark).filter(F.col("message_id") > last_id)
        )
        return new_messages.withColumn("topic", F.lit(name))

    events = decode(
        read_appended(ENRICHED).union(read_appended(ALERTS)), schemas.ENRICHED_EVENT
    )
    return events.select("topic", *schemas.ENRICHED_EVENT.names)
