"""Tests for streaming chain crash recovery and the topic reconciliation and repair jobs."""

import json
from dataclasses import dataclass, field

from odoflow.functions.counters import sum_aggs
from odoflow.plans.quality.reconciliation import (
    DELIVERY_COUNTS,
    union_topic_messages,
    reconcile_topics,
    repair_topics,
)
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.scratch import create_scratch_folder
from odoflow.sources.tables import read_table, replace_table
from odoflow.sources.topics import FolderTopic
from odoflow.specs import load_spec_sql
from odoflow.streaming.chain import run_chain
from odoflow.streaming.replay import stream_table
from odoflow.streaming.runtime import RunOptions
from tests.support import connect_duckdb


class CrashOnce:
    def __init__(self):
        self.has_crashed = False

    def __call__(self):
        if not self.has_crashed:
            self.has_crashed = True
            raise ConnectionError(
                "made-up crash: the job dies before it saves its progress"
            )


@dataclass(frozen=True)
class CrashingTopic(FolderTopic):
    """A non-transactional topic whose writer crashes once, after writing its first micro-batch."""

    crash: CrashOnce = field(default_factory=CrashOnce)

    def writer(self, messages):
        def write_batch(batch_df, _):
            batch_df.write.mode("append").parquet(self.path)
            self.crash()

        return messages.writeStream.foreachBatch(write_batch)


def collect_delivery_totals(spark, data_dir, enriched, alerts):
    sensor_messages = read_table(spark, data_dir, "sensor_messages")
    messages = union_topic_messages(
        sensor_messages, enriched.read(spark), alerts.read(spark)
    )
    windows = reconcile_topics(messages, Dimensions.load(spark, data_dir))
    topic_totals = windows.groupBy("topic").agg(*sum_aggs(*DELIVERY_COUNTS))
    return {row.topic: row for row in topic_totals.collect()}


def test_chain_delivers_at_least_once_across_three_crashes(spark, awkward, tmp_path):
    enriched, alerts = (
        CrashingTopic(create_scratch_folder(spark, name))
        for name in ("enriched", "alerts")
    )
    crash_once = CrashOnce()

    def write_counters(counters):
        replace_table(counters, str(tmp_path / "counters"))
        crash_once()

    n_restarts = run_chain(
        stream_table(spark, awkward, "sensor_messages"),
        RunOptions(str(tmp_path / "progress")),
        dimensions=Dimensions.load(spark, awkward),
        enriched=enriched,
        alerts=alerts,
        emit=write_counters,
        restarts=3,
    )
    report = collect_delivery_totals(spark, awkward, enriched, alerts)
    sql = (
        f"SELECT sum(n_enriched), sum(n_alerts) FROM ({load_spec_sql('stage_funnel')})"
    )
    [expected_counts] = connect_duckdb(awkward).sql(sql).fetchall()
    assert n_restarts == 3
    assert (
        report["enriched_log"].n_expected,
        report["alert_log"].n_expected,
    ) == expected_counts
    for row in report.values():
        assert (row.n_missing, row.n_unexpected) == (0, 0)
        assert row.n_repeated == row.n_found - row.n_expected > 0


def test_repair_appends_only_missing_messages_and_is_idempotent(
    spark, awkward, tmp_path
):
    names = ("enriched_log", "alert_log")
    topics = [FolderTopic(str(tmp_path / name)) for name in names]
    snapshots = [
        set(replace_table(read_table(spark, awkward, name), topic.path).collect())
        for name, topic in zip(names, topics)
    ]
    totals_before = collect_delivery_totals(spark, awkward, *topics)
    sensor_messages = read_table(spark, awkward, "sensor_messages")
    dimensions = Dimensions.load(spark, awkward)

    n_sent = repair_topics(sensor_messages, *topics, dimensions)
    assert n_sent == {name: totals_before[name].n_missing for name in names} and all(
        n_sent.values()
    )
    assert repair_topics(sensor_messages, *topics, dimensions) == dict.fromkeys(
        names, 0
    )
    for name, topic, rows_before in zip(names, topics, snapshots):
        rows_after = set(topic.read(spark).collect())
        assert rows_before <= rows_after
        assert (
            len({row.message_id for row in rows_after})
            == len(rows_before) + n_sent[name]
        )
        for payload in (json.loads(row.value) for row in rows_after - rows_before):
            assert None not in payload.values() and payload.get(
                "event_time", "Z"
            ).endswith("Z")
