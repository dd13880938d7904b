"""Throttle events to at most one per key per interval.

Whether an event is emitted depends on the previously emitted one, so the rule is sequential. Even
so, no step collects all of a key's events in one task:

1. Find each event's successor, the first event at least an interval later, using short time slices.
2. Mark the emitted events, which form the successor chain from the key's first event. This uses
   pointer doubling, so the number of joins on key and time is logarithmic in the chain length.
3. Add each event's weight to the emitted event that suppresses it, using partial aggregation.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions.counters import max_aggs, sum_aggs
from odoflow.functions.times import to_micros, micros_between, period_index, shift_time
from odoflow.operators.lookup import lookup_join
from odoflow.operators.windows import MergeableAggregate, with_running_aggregates
from odoflow.sources.scratch import materialize

THROTTLE_SLICE = timedelta(seconds=5)


def throttle(
    events: DataFrame,
    key_col: str,
    time_col: str,
    weight_col: str,
    interval: timedelta,
    slice_length: timedelta = THROTTLE_SLICE,
) -> DataFrame:
    """Emit each key's first event, then each event at least `interval` after the last one emitted.

    `events` must have one row per key and timestamp and no nulls, and is read several times. In the
    result, `weight_col` is summed over the emitted event and those suppressed until the next one.
    """
    points = events.select(key_col, time_col, weight_col).toDF("key", "time", "weight")
    emitted = _traverse_from_first(find_successors(points, interval, slice_length))

    period = period_index("passed_at", interval)
    cooldowns = emitted.toDF("key", "passed_at")
    cooldowns = cooldowns.withColumn("period", F.explode(F.array(period, period + 1)))
    totals = (
        lookup_join(
            points.withColumn("period", period_index("time", interval)),
            cooldowns,
            "key",
            "period",
        )
        .filter(micros_between("passed_at", "time").between(0, to_micros(interval) - 1))
        .groupBy("key", "passed_at")
        .agg(*sum_aggs("weight"))
        .toDF(key_col, time_col, weight_col)
    )
    return (
        events.drop(weight_col).join(totals, [key_col, time_col]).select(events.columns)
    )


def find_successors(
    points: DataFrame, interval: timedelta, slice_length: timedelta
) -> DataFrame:
    """Return each `key` and `time` with `is_first` and the `next` time at least `interval` later."""
    time = F.col("time")
    # Each point adds a probe row at the end of its cooldown, sorted before any real point there.
    real_point = F.struct(time.alias("at"), F.lit(True).alias("is_real"))
    probe = F.struct(
        shift_time(time, interval).alias("at"), F.lit(False).alias("is_real")
    )
    timeline = points.select(
        "key", "time", F.explode(F.array(real_point, probe)).alias("place")
    )
    is_real = F.col("place.is_real")
    with_neighbours = with_running_aggregates(
        timeline,
        ["key"],
        "place",
        period_index("place.at", slice_length),
        before={"earlier": MergeableAggregate(F.max, F.when(~is_real, time))},
        after={"next": MergeableAggregate(F.min, F.when(is_real, time))},
    )
    is_first = F.col("earlier").isNull().alias("is_first")
    return with_neighbours.filter(~is_real).select("key", "time", "next", is_first)


def _traverse_from_first(successors: DataFrame) -> DataFrame:
    """Return the points on the successor chain from each key's first point, by pointer doubling.

    After k iterations, `next` jumps 2^k steps and the first 2^k points of each chain are marked.
    """
    successors = materialize(
        successors.withColumnRenamed("is_first", "passes"), "successors"
    )
    while not successors.filter("passes AND next IS NOT NULL").isEmpty():
        # Prune unreachable points: those that are neither marked nor the target of a pointer.
        targets = successors.dropna(subset="next").select(
            "key", F.col("next").alias("time"), "passes"
        )
        emit_flags = targets.unionByName(successors.filter("passes").drop("next"))
        emit_flags = emit_flags.groupBy("key", "time").agg(*max_aggs("passes"))
        candidates = successors.drop("passes").join(emit_flags, ["key", "time"])
        next_hops = successors.select("key", "time", "next").toDF(
            "key", "next", "beyond"
        )
        doubled = lookup_join(
            candidates, next_hops, "key", "next", how="left"
        ).withColumn("next", F.col("beyond"))
        successors = materialize(doubled.select(successors.columns), "successors")
    return successors.filter("passes").select("key", "time")
