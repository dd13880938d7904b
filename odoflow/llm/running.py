"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def random_salt(group_size: Column, *key_columns: Column | str) -> Column:
    """Hash a group's n rows into about √n slices, keeping both slice size and count small."""
    return F.pmod(F.xxhash64(F.lit("slice"), *key_columns), F.ceil(F.sqrt(group_size)))


def with_preceding(
    df: DataFrame, group: str, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an exclusive running total of each amount per group; the first row gets 0.

    Rows are ordered by the `slice` column, then by `order_by`. Each slice is sorted independently,
    and only the slice totals are combined. These are joined back on the window's partition key, so
    the rows are shuffled once. The group and slice columns must not be null.
    """

    def sum_preceding(window: Window, amount: Column) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount).over(frame), F.lit(0))

    group_window = Window.partitionBy(group).orderBy("slice")
    slice_window = Window.partitionBy(group, "slice").orderBy(*order_by)
    slice_totals = df.groupBy(group, "slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    slice_offsets = slice_totals.select(
        group,
        "slice",
        *(
            sum_preceding(group_window, F.col(name)).alias(f"{name}_base")
            for name in amounts
        ),
    )
    local_sums = df.withColumns(
        {name: sum_preceding(slice_window, amount) for name, amount in amounts.items()}
    )
    return local_sums.join(slice_offsets, [group, "slice"]).select(
        *df.columns,
        *((F.col(name) + F.col(f"{name}_base")).alias(name) for name in amounts),
    )
