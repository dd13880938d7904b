"""Merge consecutive rows per key into sessions, runs or versions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from odoflow.functions.times import to_micros, micros_between, period_index
from odoflow.operators.windows import TIME_SLICE


@dataclass(frozen=True)
class SpanMergeRule:
    """Conditions for merging two adjacent spans (rows with a `start` and an `end`).

    Spans merge if they share the same `keys`, match on the `same` columns, and are at most
    `max_gap` apart. `measures` are aggregates whose input and output columns have the same name,
    so they can be reapplied to partial results.

    `bridge` accounts for the gap between spans. Given a window in which `lag` returns the previous
    span, it returns the amounts to add to summed measures whenever two spans are merged.
    """

    keys: Sequence[str]
    max_gap: timedelta | None = None
    same: Sequence[str] = ()
    measures: Sequence[Column] = ()
    bridge: Callable[[WindowSpec], dict[str, Column]] | None = None


def points_to_spans(points: DataFrame, time_col: str) -> DataFrame:
    """Convert points to zero-length spans."""
    return points.withColumns({"start": F.col(time_col), "end": F.col(time_col)}).drop(
        time_col
    )


def merge_spans(spans: DataFrame, rule: SpanMergeRule) -> DataFrame:
    """Merge spans with one window per key, for inputs with a bounded number of rows per key."""
    return _merge_within_partition(spans, rule, rule.keys).drop("_span_no", "_is_last")


def sessionize(
    spans: DataFrame,
    rule: SpanMergeRule,
    keep: Column | None = None,
    slice_length: timedelta = TIME_SLICE,
) -> DataFrame:
    """Merge points or non-overlapping spans into sessions, regardless of key skew.

    Spans are first merged within time slices. Only the first and last span of a slice can extend
    into another, so the window over the whole key sees at most two spans per slice. An existing
    `_slice` column, which must increase with `start`, is preserved so that the first merge can
    reuse an upstream shuffle by key and slice.

    Only fully merged spans that satisfy the `keep` predicate are returned.
    """
    keep = F.lit(True) if keep is None else keep
    if "_slice" not in spans.columns:
        spans = spans.withColumn("_slice", period_index("start", slice_length))
    slice_spans = _merge_within_partition(spans, rule, [*rule.keys, "_slice"], keep)

    # A complete span gets its own window partition, so the second merge leaves it unchanged.
    is_complete = (F.col("_span_no") > 1) & ~F.col("_is_last")
    slice_spans = slice_spans.filter(~is_complete | keep).withColumn(
        "_lane", F.when(is_complete, F.col("start"))
    )
    merged = _merge_within_partition(
        slice_spans, rule, [*rule.keys, "_lane"], keep, must_differ="_slice"
    )
    return merged.filter(keep).drop("_lane", "_span_no", "_is_last")


def _merge_within_partition(
    spans: DataFrame,
    rule: SpanMergeRule,
    partition_cols: Sequence[str],
    keep: Column | None = None,
    must_differ: str | None = None,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    extends_previous = previous_max_end.isNotNull()
    if rule.max_gap is not None:
        extends_previous &= micros_between(previous_max_end, "start") <= to_micros(
            rule.max_gap
        )
    for name in rule.same:
        extends_previous &= F.lag(name).over(window).eqNullSafe(F.col(name))
    if must_differ:
        extends_previous &= F.lag(must_differ).over(window) != F.col(must_differ)

    derived_cols = {
        "_opens": (~extends_previous).cast("int"),
        "_is_last": F.lead("start").over(window).isNull(),
    }
    for name, amount in (rule.bridge(window) if rule.bridge else {}).items():
        derived_cols[name] = F.col(name) + F.when(extends_previous, amount).otherwise(0)
    span_number = F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    is_singleton = (F.col("_opens") == 1) & (
        F.lead("_opens", default=0).over(window) == 1
    )
    numbered = spans.withColumns(derived_cols).withColumns(
        {"_span_no": span_number, "_is_lone": is_singleton}
    )
    if keep is not None:
        # An interior row that merges with neither neighbour is already a complete span. Filtering
        # here keeps rejected spans out of the aggregation's hash tables.
        is_complete = (F.col("_span_no") > 1) & F.col("_is_lone")
        numbered = numbered.filter(~is_complete | keep)
    return numbered.groupBy(*partition_cols, "_span_no", *rule.same).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("_is_last").alias("_is_last"),
        *rule.measures,
    )
