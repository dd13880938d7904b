"""The end-to-end pipeline: enrichment, alert detection and counting, connected by topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.functions.rules import DEFAULT_RULES, MEASURES, AlertRules
from odoflow.operators.codec import decode
from odoflow.operators.enrich import HotCars
from odoflow.plans.alerts.counters import count_alerts
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.scratch import create_scratch_folder, new_table_path, scratch_scope
from odoflow.sources.tables import replace_table
from odoflow.sources.topics import FolderTopic, Topic
from odoflow.streaming.alerting import start_alert_detection
from odoflow.streaming.counters import (
    EmitCallback,
    emit_counter_snapshots,
    read_counters,
    start_counter_board,
)
from odoflow.streaming.enrichment import start_enrichment
from odoflow.streaming.replay import replay, stream_table
from odoflow.streaming.runtime import RunOptions, supervise


def run_chain(
    sensor_messages: DataFrame,
    options: RunOptions,
    *,
    dimensions: Dimensions,
    enriched: Topic,
    alerts: Topic,
    emit: EmitCallback | None = None,
    rules: AlertRules = DEFAULT_RULES,
    hot_cars: HotCars = None,
    restarts: int = 0,
    pause_seconds: float = 0,
) -> int:
    """Run the three jobs and return the total number of restarts after failures.

    With `options.follow`, the jobs run concurrently. Otherwise each processes all available input
    before the next starts, so the final counters are complete.
    """
    spark = sensor_messages.sparkSession
    jobs = [
        lambda: start_enrichment(
            sensor_messages,
            options.for_job("enrichment"),
            dimensions=dimensions,
            target=enriched,
            hot_cars=hot_cars,
        ),
        lambda: start_alert_detection(
            enriched.stream(spark),
            options.for_job("alerts"),
            target=alerts,
            rules=rules,
        ),
        lambda: start_counter_board(alerts.stream(spark), options, emit=emit),
    ]
    restart_count = 0
    for job_group in [jobs] if options.follow else [[job] for job in jobs]:
        restart_count += supervise(job_group, restarts - restart_count, pause_seconds)
    return restart_count


def start_fused_counters(
    messages: DataFrame,
    options: RunOptions,
    *,
    dimensions: Dimensions,
    emit: EmitCallback | None = None,
    rules: AlertRules = DEFAULT_RULES,
    hot_cars: HotCars = None,
) -> StreamingQuery:
    """Emit the pipeline's counters directly from the sensor topic, skipping intermediate topics.

    Use this when those topics have no other consumers: each message is parsed once instead of
    three times. On restart, it resumes from checkpointed counters and reads only new messages.
    """
    events = decode(messages, schemas.SENSOR_EVENT, ["event_time", "car_id", *MEASURES])
    return emit_counter_snapshots(
        count_alerts(events, dimensions.snapshot(), rules, hot_cars), options, emit
    )


def stream_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived sensor topic through all three jobs and return the final counters."""
    path = new_table_path(spark, "counters")
    with scratch_scope():
        folder = create_scratch_folder(spark, "chain")
        run_chain(
            stream_table(spark, data_dir, "sensor_messages"),
            RunOptions(f"{folder}/progress"),
            dimensions=Dimensions.load(spark, data_dir).snapshot(),
            enriched=FolderTopic(f"{folder}/enriched"),
            alerts=FolderTopic(f"{folder}/alerts"),
            emit=partial(replace_table, path=path),
        )
    return read_counters(spark, path)


def stream_fused_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived sensor topic through one fused query and return the final counters."""
    path = new_table_path(spark, "counters")
    job = partial(
        start_fused_counters,
        dimensions=Dimensions.load(spark, data_dir),
        emit=partial(replace_table, path=path),
    )
    replay(spark, data_dir, "sensor_messages", job)
    return read_counters(spark, path)
