"""Test that streaming results are unaffected by micro-batching, restarts and batch replay."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from odoflow import schemas
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.topics import FolderTopic
from odoflow.specs import load_spec_sql
from odoflow.streaming import (
    brands,
    bursts,
    correlation,
    counters,
    landing,
    notifications,
    presence,
)
from odoflow.streaming.alerting import start_alert_detection
from odoflow.streaming.enrichment import start_enrichment
from odoflow.streaming.forwarding import read_published
from tests.support import MicroBatchRunner, assert_matches_sql, at, connect_duckdb

# Split by arrival time during high-traffic periods so bursts, cooldowns and pairs span batches.
BATCH_BOUNDARIES = (at(minutes=3), at(hours=24, minutes=55))


def make_table_reader(table_factory):
    return lambda spark, path: table_factory(spark, path).read().drop("batch_no")


def read_first_deliveries(spark, path):
    return (
        make_table_reader(landing.deduplicated_table)(spark, path)
        .filter("has_id")
        .drop("has_id")
    )


def read_silences(spark, path):
    return presence.find_reporting_gaps(presence.sightings_table(spark, path).read())


TABLE_JOBS = {
    "stream_counters_upsert": (
        "alert_messages",
        counters.start_color_counters,
        make_table_reader(counters.color_counters_table),
    ),
    "stream_counters_distinct": (
        "alert_messages",
        counters.start_distinct_counters,
        make_table_reader(counters.distinct_counters_table),
    ),
    "stream_alert_bursts": ("alert_messages", bursts.start_bursts, bursts.read_bursts),
    "stream_alert_cooldown": (
        "alert_messages",
        notifications.start_cooldown,
        make_table_reader(notifications.notifications_table),
    ),
    "stream_overrev_then_speeding": (
        "enriched_messages",
        correlation.start_correlation,
        make_table_reader(correlation.pairs_table),
    ),
    "quarantine_bad_messages": (
        "sensor_messages",
        landing.start_validation,
        make_table_reader(landing.quarantine_table),
    ),
    "stream_latest_car_state": (
        "sensor_messages",
        presence.start_latest_state,
        make_table_reader(presence.latest_state_table),
    ),
    "stream_dedup_events": (
        "sensor_readings",
        landing.start_deduplication,
        read_first_deliveries,
    ),
    "stream_silence_gaps": ("sensor_readings", presence.start_sightings, read_silences),
}


def run_with_restarts_and_replay(spark, work_dir, data_dir, table_name, job):
    """Stream a table in three micro-batches, restarting the job for each and replaying the second."""
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]
    received_at_index = schemas.TABLES[table_name].names.index("received_at")
    runner = MicroBatchRunner(spark, work_dir, job, schemas.TABLES[table_name])
    for batch_no in range(len(BATCH_BOUNDARIES) + 1):
        runner.send(
            *(
                row
                for row in rows
                if sum(
                    row[received_at_index].replace(tzinfo=None) >= boundary
                    for boundary in BATCH_BOUNDARIES
                )
                == batch_no
            )
        )
        if batch_no == 1:
            runner.lose_last_commit()
    return runner, rows


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_table_job_matches_spec_after_recovery(spark, awkward, tmp_path, name):
    table_name, start_job, read_output = TABLE_JOBS[name]
    path = str(tmp_path / "output")
    run_with_restarts_and_replay(
        spark, tmp_path, awkward, table_name, partial(start_job, path=path)
    )
    assert_matches_sql(read_output(spark, path), load_spec_sql(name), awkward)


def test_alert_rates_match_spec_after_recovery(spark, awkward, tmp_path):
    path = str(tmp_path / "output")
    job = partial(
        brands.start_alert_rates, dimensions=Dimensions.load(spark, awkward), path=path
    )
    run_with_restarts_and_replay(spark, tmp_path, awkward, "sensor_messages", job)
    rates_df = brands.alert_rates_table(spark, path).read()
    assert_matches_sql(rates_df, load_spec_sql("stream_fused_alert_rates"), awkward)


def test_enrichment_matches_spec_after_recovery(spark, awkward, tmp_path):
    target = FolderTopic(str(tmp_path / "output"))
    job = partial(
        start_enrichment, dimensions=Dimensions.load(spark, awkward), target=target
    )
    run_with_restarts_and_replay(spark, tmp_path, awkward, "sensor_messages", job)
    events_df = read_published(spark, target, schemas.ENRICHED_EVENT)[
        schemas.ENRICHED_EVENT.names
    ]
    assert_matches_sql(events_df, load_spec_sql("stream_enrich"), awkward)


def test_alert_detection_matches_spec_after_recovery(spark, awkward, tmp_path):
    target = FolderTopic(str(tmp_path / "output"))
    job = partial(start_alert_detection, target=target)
    run_with_restarts_and_replay(spark, tmp_path, awkward, "enriched_messages", job)
    alerts_df = read_published(spark, target, schemas.ALERT_EVENT)[
        schemas.ALERT_EVENT.names
    ]
    assert_matches_sql(alerts_df, load_spec_sql("stream_alerts"), awkward)


def test_every_message_is_landed_or_quarantined_exactly_once(spark, awkward, tmp_path):
    path = str(tmp_path / "output")
    job = partial(landing.start_validation, path=path)
    _, rows = run_with_restarts_and_replay(
        spark, tmp_path, awkward, "sensor_messages", job
    )
    landed = landing.landed_table(spark, path).read().collect()
    quarantined = landing.quarantine_table(spark, path).read().collect()
    assert sorted(row.message_id for row in landed + quarantined) == sorted(
        row[0] for row in rows
    )
    partition_names = {
        folder.name for folder in (tmp_path / "output" / "landed").glob("event_date=*")
    }
    assert partition_names == {f"event_date={row.event_time.date()}" for row in landed}


def test_deduplication_drops_seen_ids_and_separates_null_ids(spark, awkward, tmp_path):
    path = str(tmp_path / "output")
    job = partial(landing.start_deduplication, path=path)
    runner, rows = run_with_restarts_and_replay(
        spark, tmp_path, awkward, "sensor_readings", job
    )
    null_id_df = landing.deduplicated_table(spark, path).read().filter("NOT has_id")
    assert null_id_df.count() == sum(row[0] is None for row in rows) > 0

    runner.send(*rows)
    assert_matches_sql(
        read_first_deliveries(spark, path),
        load_spec_sql("stream_dedup_events"),
        awkward,
    )


def test_rpm_quantiles_count_every_message_exactly_once(spark, awkward, tmp_path):
    path = str(tmp_path / "output")
    job = partial(brands.start_rpm_quantiles, path=path)
    run_with_restarts_and_replay(spark, tmp_path, awkward, "enriched_messages", job)
    events = connect_duckdb(awkward).sql(load_spec_sql("enriched_events"))
    quantile_rows = brands.rpm_quantiles_table(spark, path).read().collect()
    message_count = sum(row.n_messages for row in quantile_rows)
    assert message_count == len(
        events.filter("event_time IS NOT NULL AND rpm IS NOT NULL")
    )
