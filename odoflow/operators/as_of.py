"""As-of (point-in-time) joins between events and state history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odoflow.functions.times import period_index
from odoflow.operators.lookup import lookup_join
from odoflow.operators.windows import (
    TIME_SLICE,
    MergeableAggregate,
    with_running_aggregates,
)
from odoflow.sources.scratch import materialize

MAX_STATES_FOR_RANGE_JOIN = 32


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    valid_from: str,
    hot_key_threshold: int = MAX_STATES_FOR_RANGE_JOIN,
) -> DataFrame:
    """Join each event to its key's latest state with `valid_from` at or before `event_time`.

    States must be unique by `key` and `valid_from`. Events without a matching state are dropped.

    Keys with at most `hot_key_threshold` states use a range join, which compares each event with
    all states of its key. That costs O(events * states), so keys with more states use a forward
    fill over a time-sliced union of events and states instead. Both strategies are exact.
    """
    events = events.filter(F.col(key).isNotNull() & F.col(event_time).isNotNull())
    counts = states.groupBy(key).count()
    hot_keys = materialize(
        counts.filter(F.col("count") > hot_key_threshold).select(key), "busy-keys"
    )
    if hot_keys.isEmpty():
        return _join_by_range(events, states, key, event_time, valid_from)

    cold_states = lookup_join(states, hot_keys, key, how="left_anti")
    hot_states = lookup_join(states, hot_keys, key, how="left_semi")
    hot_events = lookup_join(events, hot_keys, key, how="left_semi")
    return _join_by_range(events, cold_states, key, event_time, valid_from).unionByName(
        _join_by_forward_fill(hot_events, hot_states, key, event_time, valid_from)
    )


def _join_by_range(
    events: DataFrame, states: DataFrame, key: str, event_time: str, valid_from: str
) -> DataFrame:
    valid_to = F.lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
    not_expired = F.col("_until").isNull() | (F.col(event_time) < F.col("_until"))
    candidates = lookup_join(events, states.withColumn("_until", valid_to), key)
    return candidates.filter(
        (F.col(valid_from) <= F.col(event_time)) & not_expired
    ).drop("_until")


def _join_by_forward_fill(
    events: DataFrame, states: DataFrame, key: str, event_time: str, valid_from: str
) -> DataFrame:
    state = F.struct(
        valid_from, *(name for name in states.columns if name not in (key, valid_from))
    )
    timeline = (
        states.select(key, F.col(valid_from).alias(event_time), state.alias("_state"))
        .unionByName(
            events.select(key, event_time).distinct(), allowMissingColumns=True
        )
        .withColumn("_position", F.struct(event_time, F.col("_state").isNull()))
    )
    latest_state = {"_in_force": MergeableAggregate(F.max, F.col("_state"))}
    effective_states = (
        with_running_aggregates(
            timeline,
            [key],
            "_position",
            period_index(event_time, TIME_SLICE),
            before=latest_state,
        )
        .filter(F.col("_state").isNull() & F.col("_in_force").isNotNull())
        .select(key, event_time, "_in_force.*")
    )
    return lookup_join(
        events, materialize(effective_states, "states-in-force"), key, event_time
    )
