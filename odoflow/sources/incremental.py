"""Plain Parquet tables with incremental, exactly-once batch updates.

All table types assume a single writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odoflow.sources import files
from odoflow.sources.scratch import cached
from odoflow.sources.tables import create_empty_df, read_or_empty, replace_table

_STAGING_MARKER_PREFIX = "_staged_for_"
_FINISHED_MARKER = "_finished"


def _replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=list(partition_by))


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of numbered batches. A retried batch overwrites its earlier output."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read all rows, including the `batch_no` that appended each one."""
        schema = f"batch_no int, {self.schema}"
        return read_or_empty(self.spark, self.path, schema).select(
            StructType.fromDDL(schema).names
        )

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given values of the first partition column without listing other partitions."""
        schema = f"batch_no int, {self.schema}"
        folders = (f"{self.path}/{self.partition_by[0]}={value}" for value in values)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        existing = [folder for folder in folders if files.exists(self.spark, folder)]
        return (
            reader.parquet(*existing)
            if existing
            else create_empty_df(self.spark, schema)
        )

    def append(self, rows: DataFrame, batch_no: int) -> None:
        columns = StructType.fromDDL(self.schema).names
        batch_df = rows.select(*columns, F.lit(batch_no).alias("batch_no"))
        _replace_partitions(batch_df, self.path, *self.partition_by, "batch_no")


@dataclass(frozen=True)
class SummaryTable:
    """A merge-on-read table that stores one summary per batch.

    `combine` merges rows matching the schema and must be safe to reapply to its own output. Every
    `fan_in` batches are compacted into one folder, every `fan_in` of those into one, and so on.
    Write amplification and the number of folders per read are therefore both O(log(batches)).
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def add(self, summary: DataFrame, batch_no: int) -> None:
        """Write a batch's summary, overwriting any earlier attempt. Batch numbers start at 0."""
        end, width = batch_no + 1, 1
        replace_table(self._conformed(summary), self._folder(batch_no, 1))
        while end % (next_width := width * self.fan_in) == 0:
            folders = [
                self._folder(first, width)
                for first in range(end - next_width, end, width)
            ]
            replace_table(
                self._combined(folders), self._folder(end - next_width, next_width)
            )
            width = next_width
        files.make_folder(self.spark, f"{self._folder(batch_no, 1)}/{_FINISHED_MARKER}")

    def read(self) -> DataFrame:
        """Read and merge the summaries of all committed batches."""
        return self._combined(self.live_folders(self.n_batches()))

    def parts(self, n_batches: int) -> DataFrame:
        """Read the summaries of the first `n_batches` unmerged, so callers can filter them."""
        return self._scan(self.live_folders(n_batches))

    def n_batches(self) -> int:
        """Return the number of committed batches."""
        batch_nos = sorted(
            map(int, files.list_suffixes(self.spark, f"{self.path}/by_1", "from_"))
        )
        while batch_nos and not files.exists(
            self.spark, f"{self._folder(batch_nos[-1], 1)}/{_FINISHED_MARKER}"
        ):
            batch_nos.pop()
        return batch_nos[-1] + 1 if batch_nos else 0

    def live_folders(self, n_batches: int) -> list[str]:
        """Return the smallest set of folders that covers the first `n_batches`."""
        folders, width = [], 1
        while n_batches:
            start = n_batches - n_batches % (width * self.fan_in)
            folders += [
                self._folder(first, width) for first in range(start, n_batches, width)
            ]
            n_batches, width = start, width * self.fan_in
        return folders

    def _folder(self, first: int, width: int) -> str:
        return f"{self.path}/by_{width}/from_{first}"

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(*folders)
            if folders
            else create_empty_df(self.spark, self.schema)
        )

    def _combined(self, folders: list[str]) -> DataFrame:
        return self._conformed(self.combine(self._scan(folders)))

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))


@dataclass(frozen=True)
class MergeTable:
    """A copy-on-write table in which a merge rewrites only the affected partitions.

    `partitions` maps partition column names to non-null expressions derived from `keys`.

    New partitions are staged under `<path>_merges` before they replace the old ones, and
    committed merges are recorded there by label. An interrupted merge is recovered from the
    staged copy, and a merge whose label is already committed is skipped.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    partitions: Mapping[str, Column] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        return self._read_partitioned(self.path).drop(*self.partitions)

    def is_merged(self, label: object) -> bool:
        """Recover any interrupted merge, then return whether `label` is committed."""
        self._complete()
        return files.exists(self.spark, self._record(label))

    def merged_labels(self) -> list[str]:
        """Recover any interrupted merge, then return the labels of all committed merges."""
        self._complete()
        return files.list_suffixes(self.spark, self._record(""), "")

    def rewrite(
        self, update: Callable[[DataFrame], DataFrame], label: object = None
    ) -> bool:
        """Apply `update` to the existing rows and overwrite the partitions present in its result.

        Skips the update and returns False if `label` is already committed. Idempotent updates
        do not need a label.
        """
        label = uuid.uuid4().hex if label is None else label
        if self.is_merged(label):
            return False
        self._stage(update(self._read_partitioned(self.path)), label)
        self._publish(label)
        return True

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        label: object = None,
    ) -> bool:
        """Overwrite the affected partitions with `combine(existing rows, changes)` via `rewrite`.

        If the table does not exist yet, `changes` is written as is.
        """
        with ExitStack() as stack:

            def apply_changes(existing: DataFrame) -> DataFrame:
                if not files.exists(self.spark, self.path):
                    return changes
                stack.enter_context(cached(changes))
                return combine(self._touched(existing, changes), changes)

            return self.rewrite(apply_changes, label)

    def upsert(self, rows: DataFrame, label: object = None) -> bool:
        """Insert rows, replacing existing rows with matching keys. Key comparison is null-safe."""

        def replace_by_key(existing: DataFrame, new: DataFrame) -> DataFrame:
            key_match = [
                F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
            ]
            return (
                existing.alias("old")
                .join(new.alias("new"), key_match, "left_anti")
                .unionByName(new)
            )

        return self.merge(rows, replace_by_key, label)

    def accumulate(
        self, rows: DataFrame, aggs: Sequence[Column], label: object
    ) -> bool:
        """Merge partial aggregates into the existing ones, re-aggregating by key with `aggs`."""

        def merge_aggregates(existing: DataFrame, new: DataFrame) -> DataFrame:
            return existing.unionByName(new).groupBy(*self.keys).agg(*aggs)

        return self.merge(rows, merge_aggregates, label)

    @property
    def _staging(self) -> str:
        return f"{self.path.rstrip('/')}_merges/staged"

    def _record(self, label: object) -> str:
        return f"{self.path.rstrip('/')}_merges/finished/{label}"

    def _complete(self) -> None:
        for staged_label in files.list_suffixes(
            self.spark, self._staging, _STAGING_MARKER_PREFIX
        ):
            if not files.exists(self.spark, self._record(staged_label)):
                self._publish(staged_label)

    def _partition_values(self) -> list[Column]:
        return [
            expr.cast("string").alias(name) for name, expr in self.partitions.items()
        ]

    def _read_partitioned(self, path: str) -> DataFrame:
        ddl_parts = [self.schema, *(f"{name} string" for name in self.partitions)]
        return read_or_empty(self.spark, path, ", ".join(ddl_parts))

    def _touched(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        for name, expr in zip(self.partitions, self._partition_values()):
            # Collects one value per partition folder, regardless of the number of changed rows.
            affected_values = [
                row[0] for row in changes.select(expr).distinct().collect()
            ]
            existing = existing.filter(F.col(name).isin(affected_values)).drop(name)
        return existing

    def _stage(self, rows: DataFrame, label: object) -> None:
        rows = rows.select(*self.columns, *self._partition_values())
        replace_table(rows, self._staging)
        files.make_folder(
            self.spark, f"{self._staging}/{_STAGING_MARKER_PREFIX}{label}"
        )

    def _publish(self, label: object) -> None:
        rows = self._read_partitioned(self._staging)
        if (
            self.partitions
            and self.spark.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            # Avoid one small file per task in each partition; large partitions are still split.
            rows = rows.hint("rebalance", *self.partitions)
        _replace_partitions(rows, self.path, *self.partitions)
        files.make_folder(self.spark, self._record(label))
