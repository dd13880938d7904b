"""Test late data handling, state, dimension snapshots and supervision of the streaming jobs."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.catalog import QUERIES
from odoflow.session import session_settings
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.topics import FolderTopic
from odoflow.specs import load_spec_sql
from odoflow.streaming import bursts, correlation, counters, notifications, presence
from odoflow.streaming.alerting import start_alert_detection, start_rule_routing
from odoflow.streaming.chain import run_chain, start_fused_counters
from odoflow.streaming.enrichment import start_enrichment
from odoflow.streaming.forwarding import read_published
from odoflow.streaming.runtime import (
    CheckpointMismatchError,
    RunOptions,
    start,
    supervise,
)
from tests.awkward_fleet import HOT_CAR
from tests.support import (
    NO_BROADCAST_CONF,
    MicroBatchRunner,
    assert_matches_sql,
    at,
    make_message,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def make_alert_message(minute, speed=130):
    return make_message(
        minute, car_id=HOT_CAR, event_time=at(minutes=minute), speed=speed
    )


def test_counter_board_counts_late_alerts_and_recomputes_on_restart(spark, tmp_path):
    snapshots = []

    def emit(board_df):
        snapshots.append(
            [(row.window_start, row.num_of_rows) for row in board_df.collect()]
        )

    runner = MicroBatchRunner(
        spark, tmp_path, partial(counters.start_counter_board, emit=emit)
    )
    runner.send(make_alert_message(600), make_alert_message(14), make_alert_message(15))
    restarted_query = runner.send(make_alert_message(1))
    assert snapshots == [
        [(at(), 1), (at(minutes=15), 1), (at(minutes=600), 1)],
        [(at(), 2), (at(minutes=15), 1), (at(minutes=600), 1)],
    ]
    assert restarted_query.lastProgress.batchId == 0


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, tmp_path, output):
    runner = MicroBatchRunner(
        spark, tmp_path, partial(counters.start_closed_counters, path=output)
    )

    def read_closed_windows():
        return collect_sorted_rows(
            counters.read_counters(spark, output)["window_start", "num_of_rows"]
        )

    runner.send(make_alert_message(1), make_alert_message(29))
    assert read_closed_windows() == []
    runner.send(make_alert_message(2), make_alert_message(30))
    assert read_closed_windows() == [(at(), 2)]
    query = runner.send(make_alert_message(3), make_alert_message(600))
    assert read_closed_windows() == [
        (at(), 2),
        (at(minutes=15), 1),
        (at(minutes=30), 1),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_pre_epoch_events_are_counted_until_window_closes(spark, tmp_path, output):
    runner = MicroBatchRunner(
        spark, tmp_path, partial(counters.start_closed_counters, path=output)
    )
    runner.send(
        make_message(1, event_time=-1),
        make_message(2, event_time=0),
        make_alert_message(3),
    )
    runner.send(make_message(4, event_time=-1))
    closed_windows = counters.read_counters(spark, output).collect()
    assert [(row.window_start.year, row.num_of_rows) for row in closed_windows] == [
        (1969, 1),
        (1970, 1),
    ]


def test_changelog_preserves_batch_numbers_across_empty_batches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        alert_messages=[
            make_alert_message(1),
            make_alert_message(2),
            make_alert_message(40),
        ],
    )
    changelog_df = QUERIES["stream_counter_changelog"](spark, data_dir)
    assert collect_sorted_rows(changelog_df["batch_no", "num_of_rows"]) == [
        (0, 1),
        (2, 2),
        (5, 1),
    ]
    assert_matches_sql(
        changelog_df, load_spec_sql("stream_counter_changelog"), data_dir
    )


def test_late_alert_merges_two_bursts_across_midnight(spark, tmp_path, output):
    runner = MicroBatchRunner(
        spark, tmp_path, partial(bursts.start_bursts, path=output)
    )
    runner.send(make_alert_message(-4), make_alert_message(6))
    assert bursts.read_bursts(spark, output).count() == 2
    runner.send(make_alert_message(1, speed=150))
    merged_burst = (HOT_CAR, at(minutes=-4), at(minutes=6), 3, 150, None)
    assert collect_sorted_rows(bursts.read_bursts(spark, output)) == [merged_burst]


def test_cooldown_suppresses_alert_from_lagging_partition(spark, tmp_path, output):
    runner = MicroBatchRunner(
        spark, tmp_path, partial(notifications.start_cooldown, path=output)
    )
    for message_id, minute in enumerate([60, 0, 75]):
        runner.send(make_message(message_id, at(minutes=minute), car_id=1))
    notifications_df = notifications.notifications_table(spark, output).read()
    assert collect_sorted_rows(notifications_df["message_id", "n_suppressed"]) == [
        (0, 0),
        (2, 1),
    ]


def test_downstream_job_can_consume_routed_channel(spark, tmp_path, output):
    target = FolderTopic(output)
    runner = MicroBatchRunner(
        spark, tmp_path, partial(start_rule_routing, target=target)
    )
    runner.send(
        make_alert_message(1), make_message(2, event_time=at(), speed=130, rpm=7000)
    )
    runner.lose_last_commit()
    runner.send(make_message(3, event_time=at(), rpm=7000))

    totals = []
    counters.start_counter_board(
        target.channel("rpm").stream(spark),
        RunOptions(str(tmp_path / "unused")),
        emit=lambda board_df: totals.extend(
            row.num_of_rows for row in board_df.collect()
        ),
    ).awaitTermination()
    assert totals == [2]


def test_running_query_uses_dimension_snapshot_from_startup(
    spark, awkward, tmp_path, output
):
    dimensions = Dimensions.load(spark, awkward)
    dimensions_dir = str(tmp_path / "dimensions")
    target = FolderTopic(output)
    job = partial(
        start_enrichment, dimensions=dimensions.store(dimensions_dir), target=target
    )
    runner = MicroBatchRunner(spark, tmp_path, job)
    query = runner.start(follow=True)
    try:
        dimensions._replace(
            cars=dimensions.cars.withColumn("driver_id", F.lit(-1))
        ).store(dimensions_dir)
        runner.deliver(make_alert_message(1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        read_published(spark, target, schemas.ENRICHED_EVENT).first().driver_id == 100
    )


def test_chain_processes_new_messages_in_follow_mode(spark, awkward, tmp_path):
    totals = []
    chain = partial(
        run_chain,
        dimensions=Dimensions.load(spark, awkward),
        enriched=FolderTopic(str(tmp_path / "enriched")),
        alerts=FolderTopic(str(tmp_path / "alerts")),
        emit=lambda board_df: totals.append(
            sum(row.num_of_rows for row in board_df.collect())
        ),
    )
    runner = MicroBatchRunner(spark, tmp_path, chain)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(runner.start, follow=True)
        try:
            for expected_total in (1, 2):
                runner.deliver(
                    make_alert_message(expected_total),
                    make_alert_message(expected_total + 10, speed=None),
                )
                deadline = time.monotonic() + 120
                while (
                    expected_total not in totals
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result() == 0
    assert totals[-1] == 2


def test_supervise_restarts_failed_job_up_to_restart_limit(spark, tmp_path):
    failures = [OSError("made-up failure")] * 3
    processed_ids = []

    def write_batch(batch_df, _):
        if failures:
            raise failures.pop()
        processed_ids.extend(row.message_id for row in batch_df.collect())

    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, run_options: start(
            spark, df.writeStream.foreachBatch(write_batch), run_options
        ),
    )
    runner.deliver(make_alert_message(1))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        supervise([runner.start], restarts=1)
    assert supervise([runner.start], restarts=5) == 1
    assert processed_ids == [1]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    "start_job",
    [
        presence.start_latest_state,
        presence.start_sightings,
        bursts.start_bursts,
        notifications.start_cooldown,
        correlation.start_correlation,
    ],
)
def test_micro_batch_does_not_rewrite_existing_data(spark, tmp_path, output, start_job):
    uses_readings_schema = start_job is presence.start_sightings

    def make_row(car_id, minute):
        event_time = at(minutes=minute)
        if uses_readings_schema:
            return None, event_time, car_id, 130, 900, 4, event_time
        return make_message(
            100 * car_id + minute,
            event_time,
            car_id=car_id,
            event_time=event_time,
            speed=130,
        )

    schema = schemas.SENSOR_READINGS if uses_readings_schema else schemas.MESSAGE
    runner = MicroBatchRunner(spark, tmp_path, partial(start_job, path=output), schema)
    runner.send(*(make_row(car_id, 0) for car_id in range(40_000)))
    files_before = set(Path(output).rglob("*.parquet"))
    runner.send(make_row(7, 20))
    files_after = set(Path(output).rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before) <= 2
    )


def test_mismatched_checkpoint_and_output_are_rejected(spark, tmp_path, output):
    runner = MicroBatchRunner(
        spark, tmp_path, partial(presence.start_latest_state, path=output)
    )
    runner.send(make_alert_message(1))
    new_checkpoint = RunOptions(str(tmp_path / "new"))
    old_checkpoint = RunOptions(str(runner.progress))
    with pytest.raises(CheckpointMismatchError):
        presence.start_latest_state(runner.stream, new_checkpoint, path=output)
    with pytest.raises(CheckpointMismatchError):
        presence.start_latest_state(
            runner.stream, old_checkpoint, path=str(tmp_path / "other")
        )
    with pytest.raises(CheckpointMismatchError):
        start_alert_detection(runner.stream, new_checkpoint, target=FolderTopic(output))
    runner.send(make_alert_message(2))
    assert presence.latest_state_table(spark, output).read().first().n_messages == 2


def test_streaming_enrichment_mitigates_key_skew_by_default(
    spark, awkward, tmp_path, output
):
    dimensions = Dimensions.load(spark, awkward)
    skewed_messages = [
        make_message(message_id, car_id=HOT_CAR) for message_id in range(2000)
    ]
    write_rows(tmp_path / "sensor" / "flood.parquet", schemas.MESSAGE, skewed_messages)
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, NO_BROADCAST_CONF | fixed_partitions_conf):
        start_enrichment(
            FolderTopic(str(tmp_path / "sensor")).stream(spark),
            RunOptions(str(tmp_path / "progress")),
            dimensions=dimensions,
            target=FolderTopic(output),
        ).awaitTermination()
    rows_per_task = [
        pq.read_metadata(path).num_rows for path in Path(output).glob("*.parquet")
    ]
    assert sum(rows_per_task) == 2000 and max(rows_per_task) < 700


def test_fused_counters_rate_limit_backlog_and_resume_from_checkpoint(
    spark, awkward, tmp_path
):
    topic = FolderTopic(str(tmp_path / "sensor"), {"maxBytesPerTrigger": "1"})
    totals = []

    def process_alerts(*minutes):
        for minute in minutes:
            write_rows(
                f"{topic.path}/{minute}.parquet",
                schemas.MESSAGE,
                [make_alert_message(minute)],
            )
        query = start_fused_counters(
            topic.stream(spark),
            RunOptions(str(tmp_path / "progress")),
            dimensions=Dimensions.load(spark, awkward),
            emit=lambda board_df: totals.append(
                sum(row.num_of_rows for row in board_df.collect())
            ),
        )
        query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    assert (process_alerts(1, 2), process_alerts(3)) == ([1, 1], [1])
    assert totals == [1, 2, 3]


def test_supervised_run_cleans_up_dimension_snapshot(spark, awkward, tmp_path, output):
    dimensions = Dimensions.load(spark, awkward)
    target = FolderTopic(output)
    runner = MicroBatchRunner(
        spark, tmp_path, partial(start_enrichment, dimensions=dimensions, target=target)
    )
    runner.deliver(make_alert_message(1))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    supervise([runner.start])
    assert (
        target.read(spark).count() == 1
        and set(checkpoint_dir.iterdir()) == paths_before
    )
