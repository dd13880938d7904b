"""Find near-duplicate embeddings with E8 lattice hashing, verifying each link by cosine similarity.

Exact duplicates are collapsed first. The distinct vectors are hashed into lattice cells in several
tables, and vectors that share a cell are compared in tiles. A pair that shares several cells is
counted only in the first, so tiles can emit link counts and a spanning forest instead of pairs.

A dense cell would still need a quadratic number of comparisons. To avoid this, vectors within half
the threshold angle of their centroid, which form a clique by the triangle inequality, are compared
only with vectors outside that clique.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.llm.corpus import bounded_sample, deduplicate_by_id, read_corpus
from odoflow.llm.e8 import LatticeHash
from odoflow.llm.tiles import (
    deal_tiles,
    map_tiles,
    candidate_pair_mask,
    filter_multi_group_buckets,
    join_tile_contents,
)
from odoflow.llm.union_find import connected_components, union_sets
from odoflow.operators.lookup import lookup_join
from odoflow.sources.scratch import materialize

_MIN_DENSE_CELL_SAMPLES = 8


class DenseCell(NamedTuple):
    """The centroid of a dense cell and the id of a nearby vector, used as the clique id."""

    centre: np.ndarray
    anchor: int


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = 512,
    sample_size: int = 4096,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (smallest connected id) and `kept` per vector.

    Pairs with cosine similarity below `threshold` are never linked. A pair exactly at the
    threshold is found with probability `recall`, and more similar pairs with higher probability.
    Dense cells are detected from a sample of at most `sample_size` vectors. Sampling affects only
    performance: every vector is indexed.

    Ids must be integers. Null vectors, zero vectors and vectors with a null or non-finite element
    are never linked, nor are pairs with different dimensions. Rows are deduplicated by id. A row
    with a null id has no links and is kept. Other columns are ignored, and empty input returns
    no rows.
    """
    rows = vectors.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    rows = deduplicate_by_id(rows, "id").withColumn(
        "digest", _vector_digest(F.col("vector"))
    )
    digests = materialize(rows.select("id", "digest"), "digests")
    has_digest = F.col("digest").isNotNull()
    n_valid = digests.filter(has_digest).count()

    lattice = LatticeHash.tuned(threshold, n_valid, recall)
    sample = bounded_sample(
        rows.filter(has_digest), n_valid, "id", sample_size
    ).toArrow()
    dense_cells = _find_dense_cells(
        lattice, sample, block_size * len(sample) / max(n_valid, 1)
    )
    group_udf = F.arrow_udf(
        lambda *columns: _assign_groups(lattice, dense_cells, *columns), "long"
    )
    distinct = (
        rows.filter(has_digest)
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    distinct = materialize(
        distinct.withColumn("group", group_udf("id", "vector")), "vectors"
    )

    matches = materialize(
        _compare_candidates(distinct, lattice, block_size), "findings"
    )
    summary = materialize(_summarise_links(distinct.drop("vector"), matches), "summary")
    component = F.coalesce("component", "id")
    return lookup_join(digests, summary, "digest", how="left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if the id is null or the vector is invalid."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = F.col("id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (1, 2)
    )
    return F.when(is_valid, F.unhex(F.concat(*hashes)))


def _compare_candidates(
    distinct: DataFrame, lattice: LatticeHash, block_size: int
) -> DataFrame:
    cells_udf = F.arrow_udf(
        lambda vectors: _assign_cells(lattice, vectors), "array<long>"
    )
    members = distinct.select(
        "id", "group", F.explode_outer(cells_udf("vector")).alias("bucket")
    )
    tiles = deal_tiles(
        filter_multi_group_buckets(members).withColumn("weight", F.lit(1)), block_size
    )
    tiles = join_tile_contents(
        tiles.select("bucket", "tile", "side", "id"), distinct.drop("digest")
    )
    return map_tiles(
        tiles, partial(_verify_candidates, lattice), "id long, n_links long, root long"
    )


def _summarise_links(distinct: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each linked digest's component and its link count, inside and outside its clique."""
    links = (
        matches.select("id", "root")
        .union(distinct.select("id", "group"))
        .toDF("a", "b")
    )
    labels = connected_components(
        materialize(links.filter("a != b").distinct(), "links")
    )
    external_link_counts = matches.groupBy("id").agg(F.sum("n_links").alias("beyond"))
    cliques = distinct.groupBy("group").agg(
        F.sum("copies").alias("size"), F.count("*").alias("n")
    )
    cliques = materialize(cliques.filter("n > 1"), "cliques")

    n_links = F.coalesce("size", "copies") - 1 + F.coalesce("beyond", F.lit(0))
    component = F.coalesce("component", "id")
    return (
        lookup_join(distinct, cliques, "group", how="left")
        .join(external_link_counts, "id", "left")
        .join(labels, "id", "left")
        .select("digest", n_links.alias("n_links"), component.alias("component"))
        .filter(F.col("n_links") > 0)
    )


def _normalise_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and float64 unit vectors for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = np.array(pc.list_flatten(vectors.take(rows)), np.float64).reshape(
            -1, dim
        )
        # Scaling by a power of two is exact and avoids overflow or underflow when squaring.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _clique_cosine_threshold(lattice: LatticeHash) -> float:
    return math.cos(math.acos(lattice.threshold) / 2) + 1e-9


def _find_dense_cells(
    lattice: LatticeHash, sample: pa.Table, min_rows: float
) -> list[DenseCell]:
    """Return the cells with at least `min_rows` sampled vectors near their centroid."""
    dense_cells = []
    min_rows = max(min_rows, _MIN_DENSE_CELL_SAMPLES)
    for rows, unit_vectors in _normalise_by_dimension(sample["vector"]):
        cells = lattice.cells(unit_vectors).reshape(len(rows), -1)
        cell_ids, counts = np.unique(cells, return_counts=True)
        unassigned = np.ones(len(rows), bool)
        for cell_id in cell_ids[np.argsort(-counts)][
            : np.count_nonzero(counts >= min_rows)
        ]:
            in_cell = unassigned & (cells == cell_id).any(axis=1)
            if in_cell.sum() < min_rows:
                continue
            centroid = unit_vectors[in_cell].sum(axis=0)
            centroid /= np.linalg.norm(centroid)
            in_clique = unassigned & (
                unit_vectors @ centroid >= _clique_cosine_threshold(lattice) + 1e-9
            )
            if in_clique.sum() >= min_rows:
                dense_cells.append(
                    DenseCell(centroid, sample["id"][rows[in_clique][0]].as_py())
                )
                unassigned &= (
                    unit_vectors @ centroid < _clique_cosine_threshold(lattice) - 1e-9
                )
    return dense_cells


def _assign_groups(
    lattice: LatticeHash, dense_cells: list[DenseCell], ids: pa.Array, vectors: pa.Array
):
    """Return each vector's group id: the anchor of the first nearby dense cell, or its own id."""
    groups = ids.to_numpy().copy()
    for rows, unit_vectors in _normalise_by_dimension(vectors):
        for centroid, anchor in reversed(dense_cells):
            if len(centroid) == unit_vectors.shape[1]:
                groups[
                    rows[unit_vectors @ centroid >= _clique_cosine_threshold(lattice)]
                ] = anchor
    return pa.array(groups)


def _assign_cells(lattice: LatticeHash, vectors: pa.Array) -> pa.Array:
    cells = np.zeros((len(vectors), lattice.tables * (lattice.probes + 1)), np.int64)
    for rows, unit_vectors in _normalise_by_dimension(vectors):
        cells[rows] = lattice.cells(unit_vectors).reshape(len(rows), -1)
    return pa.ListArray.from_arrays(
        np.arange(len(cells) + 1) * cells.shape[1], cells.reshape(-1)
    )


def _verify_candidates(
    lattice: LatticeHash, rows: pa.Table, tiles: list[slice]
) -> pa.RecordBatch:
    """Return the link count and union-find root of each vector linked within these tiles."""
    bucket, side, group = (
        rows[name].to_numpy() for name in ("bucket", "side", "group")
    )
    ids, first_rows, inverse = np.unique(
        rows["id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = rows["copies"].to_numpy()[first_rows]
    n_links = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))

    for members, unit_vectors in _normalise_by_dimension(
        rows["vector"].take(first_rows)
    ):
        member_index = np.full(len(ids), -1)
        member_index[members] = np.arange(len(members))
        matches = []
        for tile in tiles:
            idx = member_index[inverse[tile]]
            is_candidate = candidate_pair_mask(side[tile], group[tile]) & np.outer(
                idx >= 0, idx >= 0
            )
            a, b = np.nonzero(
                is_candidate
                & (unit_vectors[idx] @ unit_vectors[idx].T >= lattice.threshold)
            )
            matches.append(np.stack([idx[a], idx[b], bucket[tile][a]]))
        a, b = (
            members[end]
            for end in _filter_to_first_shared_cell(
                lattice, unit_vectors, *np.hstack(matches)
            )
        )
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        union_sets(root, a, b)

    result = pa.record_batch({"id": ids, "n_links": n_links, "root": ids[root]})
    return result.filter(n_links > 0)


def _filter_to_first_shared_cell(
    lattice: LatticeHash,
    unit_vectors: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    cell: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose first shared cell, in the lower-id vector's probe order, is `cell`."""
    paired = np.flatnonzero(
        np.bincount(np.concatenate([a, b]), minlength=len(unit_vectors))
    )
    cells = np.zeros((lattice.tables, lattice.probes + 1, len(unit_vectors)), np.int64)
    if len(paired):
        cells[..., paired] = lattice.cells(unit_vectors[paired]).transpose(1, 2, 0)

    # Indices are ordered by id, so every task scans the cells of the same vector in a pair.
    a, b = np.minimum(a, b), np.maximum(a, b)
    pending = np.arange(len(a))
    is_first = np.zeros(len(a), bool)
    for table in cells:
        for probe in table:
            a_cells = probe[a[pending]]
            collides = (table[:, b[pending]] == a_cells).any(axis=0)
            is_first[pending[collides & (a_cells == cell[pending])]] = True
            pending = pending[~collides]
    return a[is_first], b[is_first]


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, component and `kept` flag at a 0.95 cosine threshold."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
