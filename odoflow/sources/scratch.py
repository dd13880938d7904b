"""Scratch storage for intermediate results that must survive executor loss.

Each result is written to a new, uniquely named folder under `spark.checkpoint.dir`. These are
the only folders the library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from odoflow.sources import files

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


@cache
def _create_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="odoflow-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_create_local_temp_folder().name).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when its owning scope closes or else on application exit."""
    folder = f"{get_shared_folder(spark)}/odoflow-{label}-{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    if (owner := _scratch_scope.get()) is not None:
        owner.callback(fs.cancelDeleteOnExit, hadoop_path)
        owner.callback(fs.delete, hadoop_path, True)
    return folder


@contextmanager
def owned_by(owner: ExitStack) -> Iterator[None]:
    """Register scratch folders this thread creates in the block for cleanup when `owner` closes."""
    token = _scratch_scope.set(owner)
    try:
        yield
    finally:
        _scratch_scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block."""
    with ExitStack() as owner, owned_by(owner):
        yield


def new_table_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for a table or topic inside a new scratch folder."""
    return f"{create_scratch_folder(spark, name)}/{name}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create an empty folder that is deleted when the block exits."""
    with ExitStack() as owner:
        with owned_by(owner):
            folder = create_scratch_folder(spark, label)
        yield folder


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage, freezes values that depend on partitioning, and gives the
    optimizer accurate size statistics for downstream joins.
    """
    path = new_table_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate scratch data."""
    with ExitStack() as owner:
        with owned_by(owner):
            rows = compute()
        return materialize(rows, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
