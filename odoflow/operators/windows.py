"""Skew-resistant window functions that spread a key's full history across tasks.

`Window.partitionBy(key)` sorts all rows of a key in a single task. These operators split each
key's rows into slices and pass each slice only the rows or aggregates it needs from the others.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from odoflow.functions.times import (
    to_micros,
    micros_between,
    period_index,
    period_start,
    shift_time,
)

# Short enough to split a hot car's week into 2,016 tasks, and long enough to hold most of a trip.
TIME_SLICE = timedelta(minutes=5)
# Slice length as a multiple N of the lookback. One row in N is replicated into the next slice.
_LOOKBACKS_PER_SLICE = 10


class MergeableAggregate(NamedTuple):
    """An aggregate that can be reapplied to partial results (sum, min or max), and its input."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def keep_last_per_timestamp(
    df: DataFrame, time_col: str, window: WindowSpec
) -> DataFrame:
    """Deduplicate by timestamp, keeping the last row. `window` must order by `time_col` first."""
    is_last = ~F.lead(time_col).over(window).eqNullSafe(F.col(time_col))
    return df.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")


def with_lookback_columns(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add the columns from `build_columns(window)`, where the window orders a key's points by time.

    The window includes every point at most `lookback` older than the current one. It may also
    include older points, so the expressions must check the age of the rows they read.

    If a key can have duplicate timestamps, `maxima` must list all remaining columns. Duplicates are
    merged into one point with the maximum of each, reusing the window's shuffle and sort.
    """
    slice_length = lookback * _LOOKBACKS_PER_SLICE
    source_slice = period_index(time_col, slice_length)
    target_slices = F.sequence(
        source_slice, period_index(shift_time(time_col, lookback), slice_length)
    )
    sliced = points.withColumn("_slice", F.explode(target_slices))
    if maxima:
        timestamp_window = Window.partitionBy(*keys, "_slice", time_col).orderBy(
            time_col
        )
        max_cols = {name: F.max(name).over(timestamp_window) for name in maxima}
        merged = sliced.repartition(*keys, "_slice").withColumns(max_cols)
        sliced = keep_last_per_timestamp(merged, time_col, timestamp_window)
    window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    return (
        sliced.withColumns(build_columns(window))
        .filter(F.col("_slice") == source_slice)
        .drop("_slice")
    )


def pair_consecutive_points(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    *value_cols: str,
) -> DataFrame:
    """Return the points that are at most `max_gap` after the previous point of the same key.

    Adds the previous point's time as `previous_time` and its `value_cols` as `previous_<name>`.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        source_cols = {
            "previous_time": time_col,
            **{f"previous_{name}": name for name in value_cols},
        }
        return {
            name: F.lag(source).over(window) for name, source in source_cols.items()
        }

    pairs = with_lookback_columns(points, keys, time_col, max_gap, build_lag_columns)
    return pairs.filter(micros_between("previous_time", time_col) <= to_micros(max_gap))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    slice_index: Column,
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over all of a key's rows `before` or `after` each row; null if there are none.

    `position_col` must be non-null and unique within a key, and `slice_index` must increase with
    it. Each slice is seeded with one extra row that aggregates the preceding and following slices,
    so the only window over a whole key holds one row per slice.
    """
    agg_specs = {**(before or {}), **(after or {})}

    def apply_running_aggs(
        input_df: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        running_cols = {}
        for name, (aggregate, _) in agg_specs.items():
            direction = (
                F.desc_nulls_first if name in (after or {}) else F.asc_nulls_first
            )
            window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
            running_cols[name] = aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        return input_df.withColumns(running_cols)

    values = {name: value for name, (_, value) in agg_specs.items()}
    sliced = df.withColumns({"_slice": slice_index, **values})
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(aggregate(name).alias(name) for name, (aggregate, _) in agg_specs.items())
    )
    seeded = sliced.unionByName(
        apply_running_aggs(slice_totals, keys, "_slice"), allowMissingColumns=True
    )
    running = apply_running_aggs(seeded, [*keys, "_slice"], position_col)
    return running.filter(F.col(position_col).isNotNull()).drop("_slice")


def compute_rolling_aggregates(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their rolling sum or maximum per key over `(time - duration, time]`.

    Timestamps must be unique within a key. Spark recomputes a sliding frame for every row, which
    is quadratic for a hot key. With time bucketed into periods of `duration`, a frame is a prefix
    of its own period plus a suffix of the previous one, and both are running aggregates.
    """
    is_original = F.col("_shift") == 0
    offset = micros_between(period_start(time_col, duration), time_col)
    # Replicate each point into the next period, where it sorts just before any equal offset.
    replicated = points.withColumn(
        "_shift", F.explode(F.array(F.lit(0), F.lit(1)))
    ).withColumns(
        {
            "_period": period_index(time_col, duration) + F.col("_shift"),
            "_position": offset * 2 - F.col("_shift"),
        }
    )
    aggregates = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    def build_agg_specs(
        prefix: str, condition: Column
    ) -> dict[str, MergeableAggregate]:
        return {
            f"{prefix}_{name}": MergeableAggregate(
                aggregate, F.when(condition, F.col(name))
            )
            for name, aggregate in aggregates.items()
        }

    running = with_running_aggregates(
        replicated,
        [*keys, "_period"],
        "_position",
        F.floor(offset / to_micros(TIME_SLICE / 2)),
        before=build_agg_specs("_recent", is_original),
        after=build_agg_specs("_older", ~is_original),
    )
    rolling_cols = {}
    for name in aggregates:
        partial_cols = (name, f"_recent_{name}", f"_older_{name}")
        rolling_cols[name] = (
            sum(map(F.zeroifnull, partial_cols))
            if name in sums
            else F.greatest(*partial_cols)
        )
    return running.filter(is_original).withColumns(rolling_cols).select(points.columns)
