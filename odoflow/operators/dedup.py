"""Streaming deduplication with deterministic row selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit one row per key: the lowest by `order_by` in the first micro-batch containing the key.

    The result has the `keys` and `order_by` columns and must be written in update mode. Nulls sort
    last. State is retained indefinitely for every key.

    `dropDuplicates` would keep an arbitrary row from the batch and shuffle all duplicates of a key
    to one task. An aggregation selects the row deterministically and reduces duplicates before the
    shuffle. A key is new when its earliest and latest batch timestamps are equal.
    """
    sort_columns = []
    for name in order_by:
        sort_columns += [F.col(name).isNull().alias(f"_no_{name}"), F.col(name)]
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(F.struct(*sort_columns)).alias("_winner"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .filter("_is_new")
        .select(*keys, *(F.col(f"_winner.{name}") for name in order_by))
    )
