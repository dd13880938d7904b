"""Rate-limit alert notifications with a per-car cooldown."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.functions.counters import max_aggs, sum_aggs
from odoflow.operators.codec import decode
from odoflow.operators.lookup import lookup_join
from odoflow.operators.throttle import throttle
from odoflow.sources.incremental import AppendTable, SummaryTable
from odoflow.sources.scratch import materialize, new_table_path, scratch_scope
from odoflow.streaming.replay import replay
from odoflow.streaming.runtime import RunOptions, start

COOLDOWN = timedelta(minutes=15)


def notifications_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the notifications table that `start_cooldown` writes under `path`."""
    schema = (
        "message_id bigint, car_id bigint, received_at timestamp, n_suppressed bigint"
    )
    return AppendTable(spark, f"{path}/notifications", schema)


def _get_latest_cooldowns(waits: DataFrame) -> DataFrame:
    latest = F.max(F.struct("received_at", "n_alerts", "message_id")).alias("last")
    return waits.groupBy("car_id").agg(latest).select("car_id", "last.*")


def _cooldowns_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the table of each car's last notification and the number of alerts it covers."""
    schema = "car_id bigint, received_at timestamp, message_id bigint, n_alerts bigint"
    return SummaryTable(spark, f"{path}/waits", schema, _get_latest_cooldowns)


def start_cooldown(
    messages: DataFrame,
    options: RunOptions,
    *,
    path: str,
    cooldown: timedelta = COOLDOWN,
) -> StreamingQuery:
    """Notify at most once per car per `cooldown` of arrival time, counting suppressed alerts.

    Notifications are appended to `path/notifications`; cooldown state is persisted in `path/waits`.
    """
    spark = messages.sparkSession
    alerts = decode(messages, schemas.ALERT_EVENT, ["car_id"]).dropna(subset="car_id")
    notifications = notifications_table(spark, path)
    cooldowns = _cooldowns_table(spark, path)
    car_window = Window.partitionBy("car_id").orderBy("received_at")
    n_suppressed = F.lag("n_alerts", default=1).over(car_window) - 1

    def write_notifications(batch: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            # Read cooldown state from earlier batches only, so that retries are deterministic.
            arrival_counts = _count_arrivals_with_cooldowns(
                materialize(batch, "alerts"), cooldowns.parts(batch_no)
            )
            arrival_counts = materialize(arrival_counts, "instants")
            allowed = throttle(
                arrival_counts, "car_id", "received_at", "n_alerts", cooldown
            )
            notified = materialize(
                allowed.withColumn("n_suppressed", n_suppressed), "notified"
            )
            notifications.append(notified.filter(~F.col("was_sent")), batch_no)
            cooldowns.add(_get_latest_cooldowns(notified), batch_no)

    writer = alerts.select(
        "car_id", "received_at", "message_id"
    ).writeStream.foreachBatch(write_notifications)
    return start(spark, writer, options, output=path)


def _count_arrivals_with_cooldowns(alerts: DataFrame, waits: DataFrame) -> DataFrame:
    """Count alerts per car and arrival time, including each car's last notification.

    An alert that a lagging partition delivers after a newer notification is suppressed by it.
    """
    waits = _get_latest_cooldowns(
        waits.join(alerts.select("car_id").distinct(), "car_id", "left_semi")
    )
    last_notified = waits.select("car_id", F.col("received_at").alias("notified_at"))
    arrivals = lookup_join(alerts, last_notified, "car_id", how="left").select(
        "car_id",
        F.greatest("received_at", "notified_at").alias("received_at"),
        "message_id",
        F.lit(1).alias("n_alerts"),
        F.lit(False).alias("was_sent"),
    )
    return (
        arrivals.unionByName(waits.withColumn("was_sent", F.lit(True)))
        .groupBy("car_id", "received_at")
        .agg(
            F.min("message_id").alias("message_id"),
            *sum_aggs("n_alerts"),
            *max_aggs("was_sent"),
        )
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert topic and return its notifications, at most one per car every 15 minutes."""
    path = new_table_path(spark, "cooldown")
    replay(spark, data_dir, "alert_messages", partial(start_cooldown, path=path))
    return notifications_table(spark, path).read().drop("batch_no")
