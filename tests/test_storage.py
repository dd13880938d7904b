from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.counters import sum_aggs
from odoflow.sources import incremental
from odoflow.sources.incremental import AppendTable, MergeTable, SummaryTable
from odoflow.sources.scratch import materialize, get_shared_folder, temporary_folder
from odoflow.sources.tables import WriteError, read_table
from odoflow.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import at, collect_sorted_rows

COUNTS_SCHEMA = "part int, key string, n bigint"


@pytest.fixture
def counts(spark, tmp_path):
    partitions = {"p": F.col("part")}
    return MergeTable(
        spark, str(tmp_path / "counts"), COUNTS_SCHEMA, ["part", "key"], partitions
    )


def add(table, batch_no, *rows):
    return table.accumulate(
        table.spark.createDataFrame(rows, COUNTS_SCHEMA), sum_aggs("n"), batch_no
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(counts):
    assert counts.read().collect() == []
    assert add(counts, 0, (1, "a", 1), (2, "a", 1), (2, None, 1))
    files_before = sorted(Path(counts.path, "p=1").iterdir())

    assert add(counts, 1, (2, None, 5), (3, "a", 1))
    assert not add(counts, 1, (2, None, 5), (3, "a", 1))
    assert add(counts, 2)
    assert collect_sorted_rows(counts.read()) == [
        (1, "a", 1),
        (2, "a", 1),
        (3, "a", 1),
        (2, None, 6),
    ]
    assert sorted(Path(counts.path, "p=1").iterdir()) == files_before


def test_upsert_replaces_rows_with_null_keys(spark, counts):
    counts.upsert(spark.createDataFrame([(1, None, 1), (1, "", 1)], COUNTS_SCHEMA))
    counts.upsert(spark.createDataFrame([(1, None, 7)], COUNTS_SCHEMA))
    assert collect_sorted_rows(counts.read()) == [(1, "", 1), (1, None, 7)]


@pytest.mark.parametrize("written_share", ["none", "part", "all"])
def test_interrupted_merge_is_recovered_by_next_merge(
    counts, monkeypatch, written_share
):
    add(counts, 0, (1, "a", 1), (1, "b", 1))
    replace_partitions = incremental._replace_partitions

    def failing_replace_partitions(df, *args):
        if written_share != "none":
            replace_partitions(df.limit(1) if written_share == "part" else df, *args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(incremental, "_replace_partitions", failing_replace_partitions)
        add(counts, 1, (1, "a", 10))

    add(counts, 2, (1, "b", 100))
    assert not add(counts, 1, (1, "a", 10))
    assert collect_sorted_rows(counts.read()) == [(1, "a", 11), (1, "b", 101)]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "log"), COUNTS_SCHEMA, ["part"])
    for batch_no in (0, 1, 1):
        table.append(spark.createDataFrame([(5, "a", 1)], COUNTS_SCHEMA), batch_no)
    assert collect_sorted_rows(table.read()) == [(0, 5, "a", 1), (1, 5, "a", 1)]


def test_summary_table_compacts_batches_and_ignores_uncommitted_batch(spark, tmp_path):
    def sum_counts(df):
        return df.groupBy("part", "key").agg(*sum_aggs("n"))

    table = SummaryTable(
        spark, str(tmp_path / "totals"), COUNTS_SCHEMA, sum_counts, fan_in=2
    )
    assert table.read().collect() == []
    for batch_no in (0, 1, 2, 3, 3, 4, 5, 6):
        table.add(
            spark.createDataFrame([(1, None, 2**batch_no)], COUNTS_SCHEMA), batch_no
        )
    spark.createDataFrame([(1, None, 128)], COUNTS_SCHEMA).write.parquet(
        f"{table.path}/by_1/from_7"
    )
    assert collect_sorted_rows(table.read()) == [(1, None, 127)]
    assert [row.n for row in table.parts(7).orderBy("n").collect()] == [15, 48, 64]


def test_read_table_accepts_dimensions_with_32_bit_ids(spark, tmp_path):
    int32_schema = ", ".join(f"{name} int" for name in schemas.CARS.names)
    spark.createDataFrame([(1, 2, 3, None)], int32_schema).write.parquet(
        str(tmp_path / "cars")
    )
    assert collect_sorted_rows(read_table(spark, tmp_path, "cars")) == [(1, 2, 3, None)]


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3), "numbers")
    with temporary_folder(spark, "block") as temp_dir:
        assert Path(temp_dir).parent == Path(checkpoint_dir)
    assert not Path(temp_dir).exists()
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_folder_topic_assigns_unique_ids_across_appends(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(3):
        topic.append(spark.range(0, 50, 1, 4).select(F.lit("{}").alias("value")))
    assert topic.read(spark).select("message_id").distinct().count() == 150


def test_folder_topic_rejects_batch_append_to_streaming_sink(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(WriteError, match="fed by a stream"):
        FolderTopic(str(tmp_path)).append(
            spark.range(1).select(F.lit("{}").alias("value"))
        )


def test_open_topic_parses_uris():
    # The hostnames are placeholders.
    topic = open_topic("kafka://a:9092,b:9092/alerts?maxOffsetsPerTrigger=10")
    assert topic.source_options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "alerts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    assert topic.stream_options == topic.source_options
    assert "maxOffsetsPerTrigger" in KafkaTopic("a:9092", "alerts").stream_options
    assert open_topic("hdfs://a/topics/alerts") == FolderTopic("hdfs://a/topics/alerts")
    assert open_topic("/alerts?channel=rpm") == FolderTopic("/alerts").channel("rpm")
    assert open_topic("kafka://a:9092/alerts?channel=rpm") == KafkaTopic(
        "a:9092", "alerts-rpm"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_kafka_record_to_message_round_trip(spark):
    topic = KafkaTopic("a:9092", "alerts")
    records_df = spark.createDataFrame(
        [(0, 5, at(), "é".encode()), (1, 5, at(), None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    messages_df = topic.messages_from(records_df)
    assert messages_df.columns == schemas.MESSAGE.names
    assert collect_sorted_rows(messages_df) == [(5, at(), "é"), (2**48 + 5, at(), None)]
    assert collect_sorted_rows(topic.records_from(messages_df)) == [
        ("alerts", "é"),
        ("alerts", None),
    ]
    routed_df = topic.records_from(messages_df.withColumn("channel", F.lit("rpm")))
    assert routed_df.first().topic == topic.channel("rpm").name == "alerts-rpm"
