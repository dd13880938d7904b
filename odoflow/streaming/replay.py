"""Replay an archived table through a streaming job in arrival order."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow.functions.times import DAY, period_index
from odoflow.operators.ranking import with_global_row_number
from odoflow.sources import files
from odoflow.sources.scratch import temporary_folder
from odoflow.sources.tables import read_table, resolve_table_path
from odoflow.streaming.runtime import RunOptions

Job = Callable[[DataFrame, RunOptions], StreamingQuery]


class BatchPlan(NamedTuple):
    """An expression for each row's batch number, and the batches that must run even if empty."""

    number: Column
    required: Sequence[int] = ()


def by_day(rows: DataFrame) -> BatchPlan:
    """Plan one batch per UTC arrival date."""
    return BatchPlan(period_index(rows["received_at"], DAY))


def last_day_apart(rows: DataFrame) -> BatchPlan:
    """Plan two batches: rows before the last UTC arrival date, then rows on that date."""
    day = period_index("received_at", DAY)
    last_day = rows.agg(F.max(day)).first()[0]
    return BatchPlan((day == last_day).cast("int"), range(2))


def equal_periods(rows: DataFrame, count: int = 3) -> BatchPlan:
    """Plan batches that cover equal intervals of arrival time."""
    arrival = F.unix_micros("received_at")
    earliest, latest = rows.agg(F.min(arrival), F.max(arrival)).first()
    if earliest is None:
        return BatchPlan(F.lit(0))
    return BatchPlan(F.floor((arrival - earliest) / ((latest - earliest) // count + 1)))


def equal_sizes(messages: DataFrame, count: int) -> BatchPlan:
    """Plan equal-sized batches: message i of N, in arrival order, goes to batch `count*i // N`."""
    order_by = ["received_at", "message_id"]
    numbered = with_global_row_number(messages.select(order_by), order_by, "i")
    total = messages.count()
    offsets = [(batch_no * total + count - 1) // count for batch_no in range(1, count)]
    # Only the first message of each batch is looked up, so the payloads are never sorted.
    sort_key = F.array(F.unix_micros("received_at"), "message_id")
    bounds = dict(
        numbered.filter(F.col("i").isin(offsets)).select("i", sort_key).collect()
    )
    bound_checks = (
        sort_key >= F.lit(bounds[i]).cast("array<long>") for i in offsets if i in bounds
    )
    return BatchPlan(
        sum((check.cast("int") for check in bound_checks), F.lit(0)), range(count)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a single-batch stream without copying its files."""
    folder, _, basename = resolve_table_path(spark, data_dir, name).rpartition("/")
    # The file source accepts a single file only if its path is a glob pattern.
    pattern = f"{folder}/{{{basename}}}"
    return spark.readStream.schema(read_table(spark, data_dir, name).schema).parquet(
        pattern
    )


def replay(spark: SparkSession, data_dir: str, name: str, job: Job) -> None:
    """Run a streaming job over a table until all rows are processed."""
    with temporary_folder(spark, "replay") as folder:
        options = RunOptions(f"{folder}/progress")
        job(stream_table(spark, data_dir, name), options).awaitTermination()


def replay_in_batches(
    spark: SparkSession,
    data_dir: str,
    name: str,
    plan_batches: Callable[[DataFrame], BatchPlan],
    job: Job,
    resumed_job: Job | None = None,
) -> None:
    """Run a streaming job over a table in the micro-batches defined by `plan_batches`.

    The table is partitioned in a single pass, and each batch is then moved into the job's input
    directory. Before the last batch the job is stopped, and it or `resumed_job` is started from the
    checkpoint.
    """
    rows = read_table(spark, data_dir, name)
    plan = plan_batches(rows)
    with temporary_folder(spark, "replay") as folder:
        staging_dir = f"{folder}/waiting"
        input_dir = f"{folder}/inbox"
        rows.withColumn("batch", plan.number).write.parquet(
            staging_dir, partitionBy="batch"
        )
        nonempty_batches = set(
            map(int, files.list_suffixes(spark, staging_dir, "batch="))
        )
        *earlier_batches, last_batch = sorted(
            nonempty_batches.union(plan.required)
        ) or [0]
        files.make_folder(spark, input_dir)

        def publish_batch(batch_no: int) -> None:
            if batch_no not in nonempty_batches:
                rows.filter(F.lit(False)).write.parquet(
                    f"{staging_dir}/batch={batch_no}"
                )
            files.rename(
                spark, f"{staging_dir}/batch={batch_no}", f"{input_dir}/{batch_no}"
            )

        stream = spark.readStream.schema(rows.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        options = RunOptions(f"{folder}/progress")
        if earlier_batches:
            # Another batch always follows, so advancing the watermark needs no no-data batches.
            settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
            query = job(stream, replace(options, follow=True, settings=settings))
            try:
                for batch_no in earlier_batches:
                    publish_batch(batch_no)
                    query.processAllAvailable()
            finally:
                query.stop()
        publish_batch(last_batch)
        (resumed_job or job)(stream, options).awaitTermination()
