"""Start and supervise streaming queries."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from odoflow.session import session_settings
from odoflow.sources import files
from odoflow.sources.scratch import owned_by

log = logging.getLogger(__name__)

# For state that grows with the data: store it on disk in RocksDB, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1
_PAIRING_MARKER_PREFIX = "_paired_"
_query_start_lock = threading.Lock()


class CheckpointMismatchError(ValueError):
    """Raised when a job's checkpoint does not match its output directory."""


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job.

    `checkpoint` is the checkpoint directory on shared storage. It is tied to the job's output:
    keep or replace the two together. With `follow` the job triggers a batch every `interval` until
    stopped; otherwise it ends after processing all available data. `settings` are Spark settings
    for this job only.
    """

    checkpoint: str
    follow: bool = False
    interval: str = "0 seconds"
    settings: Mapping[str, str] = field(default_factory=dict)

    def for_job(self, name: str) -> "RunOptions":
        """Return a copy of these options with a checkpoint subdirectory for the named job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    options: RunOptions,
    defaults: Mapping[str, str] | None = None,
    output: str | None = None,
) -> StreamingQuery:
    """Start a query. `defaults` are the job's Spark settings, which `options` may override.

    `output` is the query's output directory; pass it if restarts must build on its contents.
    """
    if output:
        _bind_checkpoint_to_output(spark, options.checkpoint, output)
    trigger = (
        {"processingTime": options.interval}
        if options.follow
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", options.checkpoint).trigger(**trigger)
    # A query snapshots the session's settings at startup, so they can be restored afterwards.
    with _query_start_lock, session_settings(
        spark, {**(defaults or {}), **options.settings}
    ):
        return writer.start()


def _bind_checkpoint_to_output(
    spark: SparkSession, checkpoint: str, output: str
) -> None:
    """Mark both directories with a shared ID, rejecting any already used in another pairing.

    Batch numbers start at 0 in every checkpoint. With a new checkpoint, an existing output would
    skip or overwrite batches; with an existing checkpoint, a new output would miss all earlier
    messages.
    """
    checkpoint_ids, output_ids = (
        files.list_suffixes(spark, folder, _PAIRING_MARKER_PREFIX)
        for folder in (checkpoint, output)
    )
    if checkpoint_ids == output_ids != []:
        return
    if (
        output_ids
        or checkpoint_ids
        and files.list_suffixes(spark, f"{checkpoint}/offsets", "")
    ):
        raise CheckpointMismatchError(
            f"the checkpoint {checkpoint} does not belong to {output}; keep or replace both"
        )
    pair_id = checkpoint_ids[0] if checkpoint_ids else uuid.uuid4().hex
    for folder in (checkpoint, output):
        files.make_folder(spark, f"{folder}/{_PAIRING_MARKER_PREFIX}{pair_id}")


def supervise(
    jobs: Sequence[Callable[[], StreamingQuery]],
    restarts: int = 0,
    pause_seconds: float = 0,
) -> int:
    """Run jobs concurrently until all terminate, and return the number of restarts.

    A failed job is restarted from its checkpoint. Once the `restarts` limit is reached, the next
    failure stops the other jobs and is re-raised. Scratch data created at job startup, such as a
    dimension snapshot, is released when that run ends.
    """
    running: dict[int, StreamingQuery] = {}
    cleanup_stacks = [ExitStack() for _ in jobs]

    def start_job(index: int) -> None:
        cleanup_stacks[index].close()
        with owned_by(cleanup_stacks[index]):
            running[index] = jobs[index]()

    restart_count = 0
    try:
        for index in range(len(jobs)):
            start_job(index)
        while running:
            for index, query in list(running.items()):
                try:
                    if query.awaitTermination(_POLL_SECONDS):
                        del running[index]
                except StreamingQueryException as error:
                    if restart_count == restarts:
                        raise
                    restart_count += 1
                    log.warning(
                        "restart %d of %d: %s",
                        restart_count,
                        restarts,
                        str(error).splitlines()[0],
                    )
                    time.sleep(pause_seconds)
                    start_job(index)
    finally:
        for query in running.values():
            query.stop()
        for stack in cleanup_stacks:
            stack.close()
    return restart_count
