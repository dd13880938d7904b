"""Estimate each car model's rpm limit from its readings using sigma clipping."""

import sys
from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt, sqrt

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions.exact import INTEGER_DECIMAL_TYPE
from odoflow.operators.enrich import with_model_id
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table

# Pickle the clipping function by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIP_SIGMAS = 3

# Rpm values are bucketed into zones of width 2^16. Zone 0 covers a 16-bit sensor's full range.
_ZONE_BITS = 16
_LIMITS_SCHEMA = (
    "model_id bigint, n_readings bigint, n_kept bigint, n_rounds int,"
    " mean_rpm double, rpm_limit double, zone_to_open string"
)


def compute_clipped_rpm_limits(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Apply 3-sigma clipping to each model's rpm until convergence and summarize what remains.

    Readings are scanned once into a histogram, then binned so that each model's input stays small
    for any values: one bin per value in zone 0, and one per zone elsewhere. In the rare case that
    a bound falls inside a coarse bin, that zone is expanded to per-value bins and clipping reruns.
    """
    rpm_readings = with_model_id(readings.dropna(subset="rpm"), cars).dropna(
        subset="model_id"
    )
    histogram = materialize(
        rpm_readings.groupBy("model_id", "rpm").count(), "rpm-histogram"
    )
    expanded_zones = []
    while True:
        by_model = _aggregate_histogram_bins(histogram, expanded_zones).groupBy(
            "model_id"
        )
        limits = materialize(
            by_model.applyInPandas(_sigma_clip, _LIMITS_SCHEMA), "limits"
        )
        zones_to_expand = limits.select("zone_to_open").dropna().collect()
        if not zones_to_expand:
            return limits.drop("zone_to_open")
        expanded_zones += [row.zone_to_open for row in zones_to_expand]


def _aggregate_histogram_bins(
    histogram: DataFrame, expanded_zones: list[str]
) -> DataFrame:
    rpm = F.col("rpm")
    count = F.col("count").cast(INTEGER_DECIMAL_TYPE)
    zone = F.shiftright("rpm", _ZONE_BITS)
    is_expanded = (zone == 0) | F.concat_ws(":", "model_id", zone).isin(expanded_zones)
    bin_keys = zone.alias("zone"), F.when(is_expanded, rpm).alias("value")
    return histogram.groupBy("model_id", *bin_keys).agg(
        F.min(rpm).alias("least"),
        F.max(rpm).alias("greatest"),
        F.sum(count).alias("n"),
        F.sum(count * rpm).alias("total"),
        F.sum(count * rpm * rpm).alias("squares"),
    )


def _sigma_clip(cells: pd.DataFrame) -> pd.DataFrame:
    """Sigma-clip one model's histogram bins.

    Uses arbitrary-precision integers so that a value exactly on a bound is always retained.
    """
    cells, model_id = cells.sort_values("least"), cells["model_id"].iloc[0]
    bin_mins = cells["least"].tolist()
    bin_maxes = cells["greatest"].tolist()
    prefix_sums = [
        [0, *accumulate(map(int, cells[name]))] for name in ("n", "total", "squares")
    ]

    start, stop, n_rounds = 0, len(cells), 0
    while True:
        n, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
        scaled_variance = n * sum_squares - total**2
        scaled_margin = isqrt(CLIP_SIGMAS**2 * scaled_variance)
        low, high = -((scaled_margin - total) // n), (total + scaled_margin) // n
        bin_range = bisect_left(bin_maxes, low, start, stop), bisect_right(
            bin_mins, high, start, stop
        )
        clipped_edges = [
            edge
            for edge in (bin_mins[bin_range[0]], bin_maxes[bin_range[1] - 1])
            if not low <= edge <= high
        ]
        if clipped_edges or bin_range == (start, stop):
            break
        (start, stop), n_rounds = bin_range, n_rounds + 1

    limit = (total + CLIP_SIGMAS * sqrt(scaled_variance)) / n
    zone_to_expand = (
        f"{model_id}:{clipped_edges[0] >> _ZONE_BITS}" if clipped_edges else None
    )
    return pd.DataFrame(
        [(model_id, prefix_sums[0][-1], n, n_rounds, total / n, limit, zone_to_expand)]
    )


def rpm_limits_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean rpm and rpm limit after removing outliers."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return compute_clipped_rpm_limits(readings, read_table(spark, data_dir, "cars"))
