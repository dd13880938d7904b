"""Deduplicate readings to one point per car and timestamp, the first step of every time series job.

A plain aggregation collapses any number of duplicates map-side, before its shuffle. A job that then
applies a window can skip that shuffle by aggregating only hot keys and deduplicating in the window.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoflow.functions.rules import in_normal_range
from odoflow.functions.times import period_index
from odoflow.operators.lookup import split_hot_keys
from odoflow.operators.windows import keep_last_per_timestamp


def filter_has_car_and_time(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null `car_id` and `event_time`."""
    return readings.filter(
        F.col("car_id").isNotNull() & F.col("event_time").isNotNull()
    )


def preaggregate_hot_keys(readings: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate only the (car, timestamp) keys with enough readings to fill a shuffle partition.

    Each of `aggs` must use the same name for its input and output column. The result has those
    columns plus `car_id` and `event_time`.
    """
    hot_readings, other_readings = split_hot_keys(readings, "car_id", "event_time")
    points = hot_readings.groupBy("car_id", "event_time").agg(*aggs)
    return other_readings.select(points.columns).unionByName(points)


def get_speed_points(readings: DataFrame) -> DataFrame:
    """Return the maximum in-range speed per car and timestamp."""
    valid_readings = filter_has_car_and_time(readings).filter(in_normal_range("speed"))
    return valid_readings.groupBy("car_id", "event_time").agg(
        F.max("speed").alias("speed")
    )


def get_max_pair_points(
    readings: DataFrame,
    major_col: str,
    minor_col: str,
    slice_length: timedelta | None = None,
) -> DataFrame:
    """Return the maximum pair of two int columns per car and timestamp, skipping incomplete pairs.

    The pair is packed into a bigint so Spark uses a hash aggregate; a struct would force a sort.

    If `slice_length` is set, the result has a `_slice` column and is partitioned and sorted by car
    and slice, as `sessionize` requires.
    """
    unsigned_minor = F.col(minor_col).cast("long") + 2**31
    packed = F.shiftleft(F.col(major_col).cast("long"), 32).bitwiseOR(unsigned_minor)
    pair_aggs = F.max(major_col).alias(major_col), F.max_by(minor_col, packed).alias(
        minor_col
    )
    complete = filter_has_car_and_time(readings).filter(
        F.col(major_col).isNotNull() & F.col(minor_col).isNotNull()
    )
    if slice_length is None:
        return complete.groupBy("car_id", "event_time").agg(*pair_aggs)

    slice_index = period_index("event_time", slice_length)
    sliced = preaggregate_hot_keys(complete, *pair_aggs).withColumn(
        "_slice", slice_index
    )
    window = Window.partitionBy("car_id", "_slice").orderBy(
        "event_time", major_col, minor_col
    )
    return keep_last_per_timestamp(sliced, "event_time", window)
