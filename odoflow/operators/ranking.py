"""Row numbering and ranking without a single-task sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoflow.sources.scratch import materialize

# `monotonically_increasing_id` is the partition ID followed by this many bits of row index.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by `order_by`, which must have no ties.

    The rows are range-partitioned, sorted and materialized with their IDs, so that the partition
    sizes and the row indexes within each partition come from the same run of the sort.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "sorted"
    )
    indexed = indexed.withColumn("_range", F.shiftright("_place", _ROW_BITS))

    # One row per shuffle partition, so the window and the broadcast are small at any scale.
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_before = F.coalesce(F.sum("count").over(preceding_window), F.lit(0))
    offsets = (
        indexed.groupBy("_range").count().select("_range", rows_before.alias("_offset"))
    )

    row_number = F.col("_offset") + F.col("_place").bitwiseAND(2**_ROW_BITS - 1) + start
    return indexed.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows per key by `order_by`, with their 1-based rank in `rank_col`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in every task
    before the shuffle, so a large group is never shuffled in full to one task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= count)
