"""Connected components using per-task union-find and graph contraction across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.operators.lookup import lookup_join
from odoflow.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each (`a`, `b`) pair in place in a path-compressed forest rooted at set minimums."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a][disjoint], roots[b][disjoint]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each vertex's `id` and `component`, the minimum id reachable from it.

    `edges` must be materialized and have columns `a` and `b`. In each iteration, every task runs
    union-find on its partition. An id seen by several tasks creates edges between their roots,
    which feed the next iteration until no edges remain. Roots are chosen by a reseeded hash, so
    even a chain shrinks by a constant factor per iteration. High-degree vertices are spread
    across tasks like any other id.
    """
    leader_mappings = []
    while n_edges := edges.count():
        partitioned = edges.repartition(-(-n_edges // links_per_task))
        seed = F.lit(len(leader_mappings))
        ranked = partitioned.select(
            "a", "b", F.xxhash64(seed, "a"), F.xxhash64(seed, "b")
        )
        forests = materialize(
            ranked.mapInArrow(_build_forest, "id long, root long"), "forests"
        )
        leader = F.min_by("root", F.xxhash64(seed, "root")).alias("leader")
        leaders = forests.groupBy("id").agg(leader)
        leader_mappings.append(leaders)
        cross_edges = forests.join(leaders, "id").filter(
            F.col("root") != F.col("leader")
        )
        edges = materialize(
            cross_edges.select("root", "leader").distinct().toDF("a", "b"), "links"
        )
    if not leader_mappings:
        return edges.select("a", "b").toDF("id", "component")

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        leader_labels = materialize(labels.toDF("leader", "label"), "labels")
        joined = lookup_join(leaders, leader_labels, "leader", how="left")
        labels = joined.select("id", F.coalesce("label", "leader").alias("leader"))
    min_ids = materialize(
        labels.groupBy("leader").agg(F.min("id").alias("component")), "least"
    )
    return materialize(
        lookup_join(labels, min_ids, "leader").select("id", "component"), "components"
    )


def _build_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    ids, first_idx, inverse = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.concatenate([rank_a, rank_b])[first_idx])
    roots = np.arange(len(ids))
    union_sets(roots, *np.split(np.argsort(rank_order)[inverse], 2))
    yield pa.record_batch({"id": ids[rank_order], "root": ids[rank_order][roots]})
