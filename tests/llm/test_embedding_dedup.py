import math

import numpy as np
import pytest

from odoflow.llm.corpus import read_corpus
from odoflow.llm.e8 import ROOTS, LatticeHash, nearest_point
from odoflow.llm.embedding_dedup import (
    near_duplicate_embeddings,
    find_near_duplicate_vectors,
)
from odoflow.session import session_settings
from tests.llm.support import STRESS_CONF, table, with_colliding_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    """Generate a random vector with the given cosine similarity to each unit vector."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, matrix):
    adjacency = l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95
    labels = np.array(ids)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, 2**62).min(axis=1), labels
    ):
        labels = new_labels
    return sorted(zip(ids, adjacency.sum(axis=1) - 1, labels, labels == ids))


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-9, 9, (3000, 8))
    nearest = nearest_point(points)
    assert len(ROOTS) == 240 and ((ROOTS**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    # A lattice point's Voronoi cell is bounded by the hyperplanes halfway to its 240 neighbours.
    assert ((points - nearest) @ ROOTS.T).max() <= 1


@pytest.mark.parametrize(
    "dimensions, n_vectors", [(64, 10**4), (5, 10**4), (384, 10**10)]
)
def test_tuned_hash_meets_target_recall_at_threshold(dimensions, n_vectors):
    rng = np.random.default_rng(1)
    lattice = LatticeHash.tuned(0.95, n_vectors, recall=0.99)
    unit_vectors = l2_normalize(rng.normal(size=(1500, dimensions)))
    cells = lattice.cells(unit_vectors)
    neighbour_cells = lattice.cells(make_vectors_at_cosine(rng, unit_vectors, 0.95))
    assert (cells[..., None] == neighbour_cells[:, :, None]).any(
        axis=(1, 2, 3)
    ).mean() > 0.98
    assert (cells[..., 0] == neighbour_cells[..., 0]).any(
        axis=1
    ).mean() < 0.9, "probing should matter"
    assert np.array_equal(lattice.cells(unit_vectors[7:8]), cells[7:8])


@pytest.mark.parametrize("block_size, settings", [(512, {}), (16, STRESS_CONF)])
def test_duplicate_groups_match_brute_force(spark, block_size, settings):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(150, 32)))
    chain = [base_vectors[2:3]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    matrix = np.vstack(
        [
            base_vectors,
            *chain,
            make_vectors_at_cosine(
                rng, base_vectors[10:110], rng.uniform(0.94, 0.96, (100, 1))
            ),
            # Exact duplicates, a dense cluster, and outliers that match only part of the cluster.
            base_vectors[[0] * 100],
            make_vectors_at_cosine(rng, base_vectors[[1] * 200], 0.995) * 3,
            make_vectors_at_cosine(
                rng, base_vectors[[1] * 40], rng.uniform(0.94, 0.99, (40, 1))
            ),
        ]
    )
    ids = (rng.permutation(len(matrix)) - 50).tolist()
    vectors_df = table(spark, list(zip(ids, matrix.tolist())), VECTORS_SCHEMA)
    with session_settings(spark, settings):
        groups = collect_sorted_rows(
            find_near_duplicate_vectors(
                vectors_df, recall=1 - 1e-7, block_size=block_size
            )
        )
    assert groups == brute_force_dedup(ids, matrix)


def test_query_matches_brute_force(spark, fleet):
    rows = (
        read_corpus(spark, fleet, "embeddings").select("vec_id", "embedding").collect()
    )
    expected = brute_force_dedup(
        [row[0] for row in rows], np.array([row[1] for row in rows])
    )
    assert collect_sorted_rows(near_duplicate_embeddings(spark, fleet)) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1.0, 2.0]),
    ]
    rows += [(21, [1e300, 2e300]), (22, [1e-300, 2e-300]), (23, [1.0, 2.0, 0.0])]
    groups = collect_sorted_rows(
        find_near_duplicate_vectors(
            with_colliding_columns(table(spark, rows, VECTORS_SCHEMA))
        )
    )
    duplicates = [(n, 2, 20, n == 20) for n in (20, 21, 22)]
    singletons = [(n, 0, n, True) for n in [*range(12), 23, None]]
    assert groups == singletons[:12] + duplicates + singletons[12:]
    assert find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []
