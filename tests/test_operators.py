"""Test the distributed operators against plain Python reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from odoflow.functions.counters import sum_aggs
from odoflow.functions.times import MINUTE, period_index
from odoflow.operators.as_of import join_as_of
from odoflow.operators.components import connected_components
from odoflow.operators.lookup import lookup_join
from odoflow.operators.ranking import with_global_row_number, top_n_per_key
from odoflow.operators.spans import (
    SpanMergeRule,
    points_to_spans,
    sessionize,
    merge_spans,
)
from odoflow.operators.throttle import THROTTLE_SLICE, find_successors, throttle
from odoflow.operators.windows import (
    MergeableAggregate,
    pair_consecutive_points,
    compute_rolling_aggregates,
    with_running_aggregates,
)
from odoflow.session import session_settings
from tests.support import (
    NO_BROADCAST_CONF,
    at,
    sort_rows,
    get_executed_plan,
    collect_sorted_rows,
)

POINTS_SCHEMA = "key long, time timestamp, value long"
FIXED_PARTITIONS_CONF = {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
# AQE converts planned shuffle joins to broadcast joins at runtime, which moves rows between tasks.
ADAPTIVE_BROADCAST_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def points():
    """Return points for a dense, a sparse and a single-point key, on a grid so exact gaps are common."""
    rng = random.Random(3)
    return [
        (key, at(seconds=5 * tick), rng.randrange(1, 4))
        for key, count in enumerate([900, 60, 1])
        for tick in sorted(rng.sample(range(-1000, 1000), count))
    ]


@pytest.fixture(scope="module")
def one_busy_key(spark):
    time = F.timestamp_seconds(F.col("id") * 10).alias("time")
    df = spark.range(0, 40_000, 1, 16)
    return df.select(F.lit(1).alias("key"), time, F.lit(1).alias("value"))


def largest_partition_share(frame):
    partition_sizes = Counter(
        row[0] for row in frame.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    keys = [1] * 60 + [None] * 40 + [9] * 40 + [2, 2, 3, 4]
    fact_df = spark.createDataFrame(
        [(key, "x") for key in keys], "key long, fact string"
    )
    dim_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    dim_df = spark.createDataFrame(dim_rows, "key int, name string")
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(fact_df, dim_df, "key", how=how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            fact_df.join(dim_df, "key", how)
        )
        assert "_salt" in get_executed_plan(joined_df)


def test_lookup_join_broadcasts_only_small_dimensions(spark):
    fact_df = spark.range(1000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_executed_plan(
            lookup_join(fact_df, spark.range(10), "id")
        )
        assert "Broadcast" not in get_executed_plan(
            lookup_join(fact_df, spark.range(10**9), "id")
        )


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    fact_df = spark.range(0, 30_000, 1, 16).select(
        F.greatest("id", F.lit(20_000)).alias("id")
    )
    with session_settings(
        spark, FIXED_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        assert largest_partition_share(fact_df.join(spark.range(30_000), "id")) > 0.6
        assert (
            largest_partition_share(lookup_join(fact_df, spark.range(30_000), "id"))
            < 0.2
        )


def test_time_series_operators_distribute_hot_key_across_partitions(
    spark, one_busy_key
):
    aggs = {"total": MergeableAggregate(F.sum, F.col("value"))}
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        result_dfs = [
            pair_consecutive_points(one_busy_key, ["key"], "time", MINUTE, "value"),
            compute_rolling_aggregates(
                one_busy_key, ["key"], "time", 15 * MINUTE, sums=["value"]
            ),
            with_running_aggregates(
                one_busy_key, ["key"], "time", period_index("time", MINUTE), before=aggs
            ),
            sessionize(
                points_to_spans(one_busy_key, "time"),
                SpanMergeRule(["key"], timedelta(seconds=1)),
            ),
        ]
        assert max(map(largest_partition_share, result_dfs)) < 0.2


def test_pair_consecutive_points(spark, points):
    max_gap = timedelta(seconds=15)
    df = spark.createDataFrame(points, POINTS_SCHEMA)
    pairs_df = pair_consecutive_points(df, ["key"], "time", max_gap, "value")
    expected = [
        (*point, *previous[1:])
        for previous, point in zip(points, points[1:])
        if previous[0] == point[0] and point[1] - previous[1] <= max_gap
    ]
    assert collect_sorted_rows(pairs_df) == sort_rows(expected)


def test_running_aggregates_over_preceding_and_following_rows(spark, points):
    result_df = with_running_aggregates(
        spark.createDataFrame(points, POINTS_SCHEMA),
        ["key"],
        "time",
        period_index("time", MINUTE),
        before={"total": MergeableAggregate(F.sum, F.col("value"))},
        after={"next_time": MergeableAggregate(F.min, F.col("time"))},
    )
    expected = []
    for key, time, value in points:
        total = sum(v for k, t, v in points if k == key and t < time) or None
        next_time = min(
            (t for k, t, _ in points if k == key and t > time), default=None
        )
        expected.append((key, time, value, total, next_time))
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_compute_rolling_aggregates(spark, points):
    df = spark.createDataFrame(points, POINTS_SCHEMA).withColumn("top", F.col("value"))
    result_df = compute_rolling_aggregates(
        df, ["key"], "time", MINUTE, sums=["value"], maxima=["top"]
    )
    expected = []
    for key, time, _ in points:
        values = [v for k, t, v in points if k == key and time - MINUTE < t <= time]
        expected.append((key, time, sum(values), max(values)))
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("max_gap", [None, timedelta(seconds=20)])
@pytest.mark.parametrize("slice_length", [timedelta(seconds=10), 2 * MINUTE])
def test_sessionize_is_independent_of_slice_length(
    spark, points, max_gap, slice_length
):
    sessions = []
    for key, time, value in points:
        if (
            sessions
            and sessions[-1][:2] == [key, value]
            and (not max_gap or time - sessions[-1][3] <= max_gap)
        ):
            sessions[-1][3:] = time, sessions[-1][4] + 1
        else:
            sessions.append([key, value, time, time, 1])

    spans_df = points_to_spans(
        spark.createDataFrame(points, POINTS_SCHEMA), "time"
    ).withColumn("n", F.lit(1))
    rule = SpanMergeRule(["key"], max_gap, ["value"], sum_aggs("n"))
    result_df = sessionize(spans_df, rule, F.col("n") >= 2, slice_length)
    assert collect_sorted_rows(result_df) == sort_rows(
        session for session in sessions if session[4] >= 2
    )


def test_nested_span_does_not_truncate_enclosing_span(spark):
    spans = [
        (1, at(minutes=start), at(minutes=end))
        for start, end in [(0, 30), (2, 3), (31, 32), (34, 35)]
    ]
    df = spark.createDataFrame(spans, "key long, start timestamp, end timestamp")
    merged_df = merge_spans(df, SpanMergeRule(["key"], MINUTE))
    assert collect_sorted_rows(merged_df) == [(1, at(), at(minutes=32)), spans[3]]


@pytest.mark.parametrize("few_states", [0, 10, 1000])
def test_join_as_of(spark, points, few_states):
    states = points[::7]
    events = [point[:2] for point in points + points[:50]] + [
        (None, at()),
        (0, None),
        (9, at()),
    ]
    joined_df = join_as_of(
        spark.createDataFrame(events, "key long, time timestamp"),
        spark.createDataFrame(states, "key long, since timestamp, value long"),
        "key",
        "time",
        "since",
        few_states,
    )
    expected = []
    for key, time in events:
        prior_states = [
            state[1:]
            for state in states
            if state[0] == key and time and state[1] <= time
        ]
        if prior_states:
            expected.append((key, time, *max(prior_states)))
    assert collect_sorted_rows(joined_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "slice_length, planning",
    [
        (timedelta(seconds=5), {}),
        (timedelta(seconds=7), ADAPTIVE_BROADCAST_CONF),
        (1000 * MINUTE, {}),
    ],
)
def test_throttle(spark, points, slice_length, planning):
    expected = []
    for key, time, value in points:
        if expected and expected[-1][0] == key and time < expected[-1][1] + MINUTE:
            expected[-1][2] += value
        else:
            expected.append([key, time, value])

    df = spark.createDataFrame(
        random.Random(1).sample(points, len(points)), POINTS_SCHEMA
    )
    with session_settings(spark, planning):
        result_df = throttle(df, "key", "time", "value", MINUTE, slice_length)
        assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_throttle_distributes_hot_key_across_partitions(spark):
    # One hot key has a third of the rows, all within a single throttle interval.
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("key")
    time = F.timestamp_millis(F.col("id") * 30).alias("time")
    skewed_df = spark.range(0, 30_000, 1, 16).select(key, time, F.lit(1).alias("value"))
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        successors_df = find_successors(skewed_df, 15 * MINUTE, THROTTLE_SLICE)
        assert largest_partition_share(successors_df.where("key = -1")) < 0.25
    throttled_df = throttle(skewed_df, "key", "time", "value", 15 * MINUTE)
    assert [row.value for row in throttled_df.where("key = -1").collect()] == [10_000]
    assert "Pandas" not in get_executed_plan(throttled_df)


def test_global_row_numbers_are_consecutive_across_partitions(spark, points):
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        numbered_df = with_global_row_number(
            spark.createDataFrame(points[::-1], POINTS_SCHEMA), ["key", "time"], "n", 5
        )
    assert collect_sorted_rows(numbered_df) == [
        (*point, n) for n, point in enumerate(points, 5)
    ]


def test_top_n_per_key_limits_rows_before_shuffle(spark, points):
    top_df = top_n_per_key(
        spark.createDataFrame(points, POINTS_SCHEMA), ["key"], ["time"], 2, "place"
    )
    assert [(row[0], row[3]) for row in collect_sorted_rows(top_df)] == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_connected_components(spark):
    nodes = random.Random(5).sample(range(-(2**40), 2**40), 122)
    chain = nodes[:70]
    star = nodes[70:120]
    pair = nodes[120:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        (7, 7),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in components) == sorted(
        map(sorted, (chain, star, pair))
    )
