"""Alert detection: read the enriched topic and publish to the alert topic or one topic per rule."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.functions.rules import DEFAULT_RULES, MEASURES, AlertRules
from odoflow.operators.codec import decode
from odoflow.sources.scratch import new_table_path
from odoflow.sources.topics import FolderTopic, Topic
from odoflow.streaming.forwarding import forward_events, read_published
from odoflow.streaming.replay import last_day_apart, replay, replay_in_batches
from odoflow.streaming.runtime import RunOptions


def start_alert_detection(
    messages: DataFrame,
    options: RunOptions,
    *,
    target: Topic,
    rules: AlertRules = DEFAULT_RULES,
    run_no: int | None = None,
) -> StreamingQuery:
    """Publish enriched events that violate a rule, using the `expected_gear` in each event."""
    alerts = decode(messages, schemas.ALERT_EVENT).filter(rules.is_alert())
    return forward_events(alerts, schemas.ALERT_EVENT, target, options, run_no)


def start_rule_routing(
    messages: DataFrame,
    options: RunOptions,
    *,
    target: Topic,
    rules: AlertRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Publish each alert to `target.channel(rule)` for every rule it violates.

    A single query writes all channels, so each message is decoded once and channels stay in sync.
    """
    violations = F.array(
        *(F.when(condition, name) for name, condition in rules.by_name().items())
    )
    routed = decode(messages, schemas.ALERT_EVENT).withColumn(
        "channel", F.explode(violations)
    )
    return forward_events(
        routed.dropna(subset="channel"), schemas.ALERT_EVENT, target, options
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived enriched topic through alert detection and return the decoded alerts."""
    target = FolderTopic(new_table_path(spark, "alerts"))
    replay(
        spark,
        data_dir,
        "enriched_messages",
        partial(start_alert_detection, target=target),
    )
    return read_published(spark, target, schemas.ALERT_EVENT).select(
        schemas.ALERT_EVENT.names
    )


def stream_alerts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay alert detection with a restart before the last day, tagging alerts with `run_no`."""
    target = FolderTopic(new_table_path(spark, "alerts"))
    runs = [
        partial(start_alert_detection, target=target, run_no=run_no)
        for run_no in (1, 2)
    ]
    replay_in_batches(spark, data_dir, "enriched_messages", last_day_apart, *runs)
    fields = ["run_no", "event_id", "car_id", *MEASURES]
    return read_published(spark, target, schemas.ALERT_EVENT, fields).select(
        "message_id", *fields
    )


def stream_route_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the archived enriched topic by rule and union the speed, gear and rpm channels."""
    target = FolderTopic(new_table_path(spark, "alerts"))
    replay(
        spark, data_dir, "enriched_messages", partial(start_rule_routing, target=target)
    )
    channel_dfs = (
        target.channel(rule).read(spark).withColumn("rule_name", F.lit(rule))
        for rule in DEFAULT_RULES.by_name()
    )
    alerts = decode(reduce(DataFrame.unionByName, channel_dfs), schemas.SENSOR_EVENT)
    return alerts.select("message_id", "rule_name", *schemas.SENSOR_EVENT.names)
