"""Windowed aggregations over the alert topic: alert counts, color counts and maxima.

The jobs differ in how they handle late and duplicate alerts, and in what they emit.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.functions.counters import (
    COUNTER_INPUTS,
    alert_counter_aggs,
    counter_rollup_aggs,
    peak_measure_aggs,
)
from odoflow.functions.times import (
    MINUTE,
    QUARTER_HOUR,
    format_interval,
    period_start,
    shift_time,
    utc_date,
)
from odoflow.operators.codec import decode
from odoflow.operators.counting import (
    COUNTERS_SCHEMA,
    timed_alerts,
    aggregate_window_counters,
)
from odoflow.operators.dedup import deduplicate_stream
from odoflow.sources.incremental import AppendTable, MergeTable
from odoflow.sources.scratch import create_scratch_folder, new_table_path
from odoflow.sources.tables import read_or_empty, replace_table
from odoflow.streaming.replay import (
    by_day,
    equal_periods,
    equal_sizes,
    replay,
    replay_in_batches,
)
from odoflow.streaming.runtime import LARGE_STATE_CONF, RunOptions, start

EmitCallback = Callable[[DataFrame], object]

ALLOWED_LATENESS = timedelta(minutes=15)

# By default Spark filters late rows using the previous batch's watermark, which only chained
# stateful operators need. With this disabled, a window closes as soon as the watermark passes it.
_EAGER_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def start_counter_board(
    messages: DataFrame,
    options: RunOptions,
    *,
    emit: EmitCallback | None = None,
    slide: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate the alert topic and emit all counters in window order after each batch.

    Late alerts are always counted. The job keeps one state row per window and uses a fresh
    checkpoint for each run, so every start reprocesses the topic from the beginning.
    """
    counters = aggregate_window_counters(
        timed_alerts(messages, *COUNTER_INPUTS), slide=slide
    )
    checkpoint_dir = create_scratch_folder(messages.sparkSession, "counter-board")
    return emit_counter_snapshots(
        counters, replace(options, checkpoint=checkpoint_dir), emit
    )


def emit_counter_snapshots(
    counters: DataFrame, options: RunOptions, emit: EmitCallback | None
) -> StreamingQuery:
    """After each batch, pass a full snapshot of the counters to `emit`, or print it if unset."""
    writer = counters.orderBy("window_start").writeStream.outputMode("complete")
    if emit is None:
        writer = writer.format("console").options(truncate=False, numRows=2**31 - 1)
    else:
        writer = writer.foreachBatch(lambda snapshot, _: emit(snapshot))
    return start(counters.sparkSession, writer, options)


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored counters, ordered by window start."""
    return read_or_empty(spark, path, COUNTERS_SCHEMA).orderBy("window_start")


def _aggregate_watermarked_counters(
    messages: DataFrame, lateness: timedelta
) -> DataFrame:
    # The watermark starts at the Unix epoch. Clamp earlier alerts so they are not immediately late.
    clamped_time = F.greatest("event_time", F.timestamp_seconds(F.lit(0)))
    window_start = period_start("event_time", QUARTER_HOUR)
    return (
        timed_alerts(messages, *COUNTER_INPUTS)
        .select(*COUNTER_INPUTS, clamped_time.alias("clock"))
        .withWatermark("clock", format_interval(lateness))
        .groupBy(
            F.window("clock", format_interval(QUARTER_HOUR)),
            window_start.alias("window_start"),
            shift_time(window_start, QUARTER_HOUR).alias("window_end"),
        )
        .agg(*alert_counter_aggs())
        .drop("window")
    )


def start_closed_counters(
    messages: DataFrame,
    options: RunOptions,
    *,
    path: str,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each window's counters once the watermark, delayed by `lateness`, passes its end.

    The window is then evicted and later alerts for it are dropped, so state stays bounded.
    """
    writer = _aggregate_watermarked_counters(messages, lateness).writeStream.outputMode(
        "append"
    )
    writer = writer.format("parquet").option("path", path)
    return start(
        messages.sparkSession, writer, options, _EAGER_WATERMARK_CONF, output=path
    )


def changelog_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the changelog table that `start_counter_changelog` writes at `path`."""
    return AppendTable(spark, path, COUNTERS_SCHEMA)


def start_counter_changelog(
    messages: DataFrame,
    options: RunOptions,
    *,
    path: str,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """After each batch, append the running totals of the open windows it updated."""
    spark = messages.sparkSession
    writer = _aggregate_watermarked_counters(messages, lateness).writeStream.outputMode(
        "update"
    )
    writer = writer.foreachBatch(changelog_table(spark, path).append)
    return start(spark, writer, options, _EAGER_WATERMARK_CONF, output=path)


def color_counters_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table that `start_color_counters` maintains at `path`."""
    schema = (
        "window_start timestamp, color string, num_of_rows bigint,"
        " maximum_speed int, maximum_gear int, maximum_rpm int"
    )
    partition_exprs = {"day": utc_date("window_start")}
    return MergeTable(spark, path, schema, ["window_start", "color"], partition_exprs)


def start_color_counters(
    messages: DataFrame, options: RunOptions, *, path: str
) -> StreamingQuery:
    """Upsert counters per window and lowercased color; late alerts update existing rows."""
    spark = messages.sparkSession
    counters = (
        timed_alerts(messages, *COUNTER_INPUTS)
        .groupBy(
            period_start("event_time", QUARTER_HOUR).alias("window_start"),
            F.lower("color_name").alias("color"),
        )
        .agg(F.count("*").alias("num_of_rows"), *peak_measure_aggs())
    )
    table = color_counters_table(spark, path)
    writer = counters.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda updates, _: table.upsert(updates))
    return start(spark, writer, options, output=path)


def distinct_counters_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table that `start_distinct_counters` maintains at `path`."""
    partition_exprs = {"day": utc_date("window_start")}
    return MergeTable(
        spark, path, COUNTERS_SCHEMA, ["window_start", "window_end"], partition_exprs
    )


def start_distinct_counters(
    messages: DataFrame, options: RunOptions, *, path: str
) -> StreamingQuery:
    """Maintain counters over alerts deduplicated by `event_id`, keeping the first delivery.

    Messages without an ID cannot be deduplicated, so all of them are counted.
    """
    spark = messages.sparkSession
    alerts = decode(
        messages, schemas.ALERT_EVENT, ["event_id", *COUNTER_INPUTS]
    ).withColumn("stand_in_id", F.when(F.col("event_id").isNull(), F.col("message_id")))
    deduplicated = deduplicate_stream(
        alerts,
        ["event_id", "stand_in_id"],
        ["received_at", "message_id", *COUNTER_INPUTS],
    )
    table = distinct_counters_table(spark, path)

    def accumulate_batch(batch: DataFrame, batch_no: int) -> None:
        if not table.accumulate(
            aggregate_window_counters(batch), counter_rollup_aggs(), batch_no
        ):
            # A replayed batch is already counted, but must still run to commit its IDs to state.
            batch.write.format("noop").mode("append").save()

    writer = deduplicated.writeStream.outputMode("update").foreachBatch(
        accumulate_batch
    )
    return start(spark, writer, options, LARGE_STATE_CONF, output=path)


def _replay_counter_snapshot(
    spark: SparkSession, data_dir: str, slide: timedelta | None
) -> DataFrame:
    path = new_table_path(spark, "counters")
    job = partial(
        start_counter_board, emit=partial(replace_table, path=path), slide=slide
    )
    replay(spark, data_dir, "alert_messages", job)
    return read_counters(spark, path)


def stream_alert_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert topic and return the final counters per 15-minute tumbling window."""
    return _replay_counter_snapshot(spark, data_dir, slide=None)


def stream_counters_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counters for 15-minute windows sliding every 5 minutes."""
    return _replay_counter_snapshot(spark, data_dir, slide=5 * MINUTE)


def stream_counters_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert topic in daily batches and return the counters of closed windows."""
    path = new_table_path(spark, "counters")
    job = partial(start_closed_counters, path=path)
    replay_in_batches(spark, data_dir, "alert_messages", by_day, job)
    return read_counters(spark, path)


def stream_counter_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert topic in eight equal-sized batches and return the counter changelog."""
    path = new_table_path(spark, "changelog")
    job = partial(start_counter_changelog, path=path)
    replay_in_batches(
        spark, data_dir, "alert_messages", partial(equal_sizes, count=8), job
    )
    return changelog_table(spark, path).read()


def stream_counters_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters per window and color after several batches and a restart."""
    path = new_table_path(spark, "counters")
    job = partial(start_color_counters, path=path)
    replay_in_batches(spark, data_dir, "alert_messages", equal_periods, job)
    return color_counters_table(spark, path).read()


def stream_counters_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert topic and return the final counters over deduplicated events."""
    path = new_table_path(spark, "counters")
    replay(
        spark, data_dir, "alert_messages", partial(start_distinct_counters, path=path)
    )
    return distinct_counters_table(spark, path).read()
