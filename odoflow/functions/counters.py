"""Aggregate expressions for the alert counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colors with a dedicated counter, and measures whose maximum is tracked.
COUNTED_COLORS = ("black", "white", "silver")
PEAK_MEASURES = ("speed", "gear", "rpm")

COUNTER_INPUTS = ("event_time", "color_name", *PEAK_MEASURES)
COUNT_COLUMNS = ("num_of_rows", *(f"num_of_{color}" for color in COUNTED_COLORS))
MAXIMUM_COLUMNS = tuple(f"maximum_{measure}" for measure in PEAK_MEASURES)


def has_color(color: str) -> Column:
    """Check whether `color_name` equals `color`, ignoring ASCII case only and without trimming."""
    color_name = F.col("color_name")
    return (F.octet_length(color_name) == len(color)) & color_name.rlike(f"(?i){color}")


def peak_measure_aggs() -> list[Column]:
    """Return aggregates for the maximum speed, gear and rpm, ignoring nulls."""
    return [
        F.max(measure).alias(name)
        for measure, name in zip(PEAK_MEASURES, MAXIMUM_COLUMNS)
    ]


def alert_counter_aggs() -> list[Column]:
    """Return aggregates for the total alert count, per-color counts and peak measures."""
    counts = [F.count("*"), *(F.count_if(has_color(color)) for color in COUNTED_COLORS)]
    return [
        count.alias(name) for count, name in zip(counts, COUNT_COLUMNS)
    ] + peak_measure_aggs()


def sum_aggs(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]


def max_aggs(*column_names: str) -> list[Column]:
    """Return a max aggregate for each column, aliased to the column's name."""
    return [F.max(name).alias(name) for name in column_names]


def counter_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up pre-aggregated counter rows."""
    return sum_aggs(*COUNT_COLUMNS) + max_aggs(*MAXIMUM_COLUMNS)
