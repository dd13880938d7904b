"""Locality-sensitive hashing on the E8 lattice, the densest sphere packing in eight dimensions."""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

from odoflow.llm.words import mix64

# Standard deviation of the difference in each lattice coordinate for a pair at the threshold.
_SPREAD = 0.15
# At that spread, each extra block of eight coordinates reduces cell occupancy by this factor.
_CELLS_PER_BLOCK = 100
_TRIALS = 4000


def _build_root_vectors() -> np.ndarray:
    """Return the 240 E8 root vectors, the offsets from a lattice point to its neighbours."""
    axes = np.eye(8)
    integer_roots = [
        s * axes[i] + t * axes[j]
        for (i, j), s, t in product(combinations(range(8), 2), (1, -1), (1, -1))
    ]
    half_integer_roots = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


ROOTS = _build_root_vectors()


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each row of 8 coordinates.

    Uses the Conway-Sloane decoder, which treats E8 as the union of D8 and the coset D8 + 1/2.
    """
    d8_points = _nearest_d8_point(points)
    coset_points = _nearest_d8_point(points - 0.5) + 0.5
    use_d8 = ((points - d8_points) ** 2).sum(axis=1) <= (
        (points - coset_points) ** 2
    ).sum(axis=1)
    return np.where(use_d8[:, None], d8_points, coset_points)


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    nearest = np.rint(points)
    odd_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    worst_dim = np.abs(points - nearest)[odd_rows].argmax(axis=1)
    nearest[odd_rows, worst_dim] += np.where(
        points[odd_rows, worst_dim] > nearest[odd_rows, worst_dim], 1, -1
    )
    return nearest


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` random projections, each onto `blocks` copies of E8.

    In each table, a vector hashes to its own cell and the `probes` nearest neighbouring cells.
    Two vectors collide if they share a cell.
    """

    threshold: float
    blocks: int
    tables: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def tuned(cls, threshold: float, n_vectors: int, recall: float) -> "LatticeHash":
        """Choose `blocks` to keep cells sparse and `tables` to reach `recall` at the threshold."""
        blocks = max(3, math.ceil(math.log(n_vectors + 1, _CELLS_PER_BLOCK)))
        single_table = cls(threshold, blocks, tables=1)
        rng = np.random.default_rng(single_table.seed)
        points = rng.uniform(0, 2, (_TRIALS, blocks * 8))
        cells = single_table._cells_around(points)
        perturbed_cells = single_table._cells_around(
            points + rng.normal(0, _SPREAD, points.shape)
        )
        collision_rate = (
            (cells[..., None] == perturbed_cells[:, :, None]).any(axis=(1, 2, 3)).mean()
        )
        return replace(
            single_table,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_rate)),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit cell ids for unit vectors, indexed by vector, table and probe."""
        n_coordinates = self.tables * self.blocks * 8
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        # Quantising makes every sum exact, so cells are identical across machines and batch sizes.
        projection = np.rint(
            rng.normal(0, 2**10, (unit_vectors.shape[1], n_coordinates))
        )
        shift = rng.uniform(0, 2**20, n_coordinates)
        scale = _SPREAD / math.sqrt(max(2 - 2 * self.threshold, 1e-6)) / 2**34
        chunks = np.split(
            np.rint(unit_vectors * 2**24), range(32, len(unit_vectors), 32)
        )
        return np.concatenate(
            [self._cells_around(c @ projection * scale + shift) for c in chunks]
        )

    def _cells_around(self, points: np.ndarray) -> np.ndarray:
        shape = (len(points), self.tables, self.blocks * 8)
        nearest = nearest_point(points.reshape(-1, 8))
        # All roots have equal length, so the best-aligned ones point to the closest neighbours.
        offset = np.rint((points.reshape(-1, 8) - nearest) * 2**10).astype(np.float32)
        alignment = (offset @ ROOTS.T.astype(np.float32)).reshape(*shape[:2], -1)

        # A cell id is linear in the doubled coordinates, so each root shifts it by a constant.
        factors = mix64(np.arange(1, shape[2] + 1, dtype=np.uint64)).view(np.int64)
        id_deltas = (factors.reshape(-1, 8) @ (2 * ROOTS.T).astype(np.int64)).reshape(
            -1
        )
        cell_ids = [(2 * nearest).astype(np.int64).reshape(shape) @ factors]
        for _ in range(self.probes):
            best = alignment.argmax(axis=2)
            np.put_along_axis(alignment, best[..., None], -np.inf, axis=2)
            cell_ids.append(cell_ids[0] + id_deltas[best])
        return np.stack(cell_ids, axis=2)
