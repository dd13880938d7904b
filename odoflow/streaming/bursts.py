"""Sessionization of each car's alerts into bursts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow.functions.counters import max_aggs, sum_aggs
from odoflow.functions.times import period_index
from odoflow.operators.counting import timed_alerts
from odoflow.operators.spans import SpanMergeRule, merge_spans
from odoflow.sources.incremental import SummaryTable
from odoflow.sources.scratch import new_table_path
from odoflow.streaming.replay import replay
from odoflow.streaming.runtime import RunOptions, start

BURST_GAP = timedelta(minutes=5)


def _bursts_table(spark: SparkSession, path: str) -> SummaryTable:
    schema = (
        "car_id bigint, start timestamp, end timestamp, n_alerts bigint,"
        " maximum_speed int, maximum_rpm int"
    )
    measures = sum_aggs("n_alerts") + max_aggs("maximum_speed", "maximum_rpm")
    rule = SpanMergeRule(["car_id"], BURST_GAP, measures=measures)
    return SummaryTable(spark, path, schema, partial(merge_spans, rule=rule))


def start_bursts(
    messages: DataFrame, options: RunOptions, *, path: str
) -> StreamingQuery:
    """Sessionize each car's alerts into bursts using a five-minute inactivity gap.

    Alerts in the same five-minute bucket always share a burst, so each batch is pre-aggregated to
    one row per car and bucket. A batch writes only its own bursts, even for late data. Bursts
    from different batches are merged on read.
    """
    spark = messages.sparkSession
    alerts = timed_alerts(messages, "car_id", "speed", "rpm").dropna(subset="car_id")
    table = _bursts_table(spark, path)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        buckets = batch_df.groupBy(
            "car_id", period_index("event_time", BURST_GAP).alias("slot")
        ).agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            F.count("*").alias("n_alerts"),
            F.max("speed").alias("maximum_speed"),
            F.max("rpm").alias("maximum_rpm"),
        )
        table.add(table.combine(buckets), batch_no)

    writer = alerts.select(
        "car_id", "event_time", "speed", "rpm"
    ).writeStream.foreachBatch(process_batch)
    return start(spark, writer, options, output=path)


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read and merge the bursts written by `start_bursts`."""
    bursts = _bursts_table(spark, path).read()
    return bursts.withColumnsRenamed({"start": "first_alert", "end": "last_alert"})


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived alert topic and return each car's alert bursts."""
    path = new_table_path(spark, "bursts")
    replay(spark, data_dir, "alert_messages", partial(start_bursts, path=path))
    return read_bursts(spark, path)
