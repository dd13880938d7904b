"""Plan which piece lengths to pack into each sequence, using only the length histogram.

The method is the non-negative least squares histogram packing of Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Its cost depends on the window size, not corpus size.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of length classes (bins) for the solver. Each is sized by its longest member.
LENGTH_CLASSES = 256


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences. `lengths` maps piece length to count per sequence."""

    lengths: Counter
    repeats: int
    solved: bool


def plan_patterns(histogram: np.ndarray, depth: int = 3) -> list[PackingPattern]:
    """Return packing patterns that cover every piece exactly once.

    `histogram[n]` is the number of pieces with n tokens, up to the window size. All combinations of
    up to `depth` length classes that fill the window are enumerated, and their repeat counts are
    fitted to the histogram and rounded. A combination is used only while enough pieces remain to
    fill it. Leftover pieces are packed greedily by exact length.
    """
    remaining = histogram.astype(np.int64)
    window = len(remaining) - 1
    class_width = -(-window // LENGTH_CLASSES)
    n_classes = window // class_width
    class_lengths = np.arange(1, n_classes * class_width + 1).reshape(
        n_classes, class_width
    )

    combinations = list(integer_partitions(n_classes, depth))
    packing_matrix = np.zeros((n_classes, len(combinations)))
    for column, classes in enumerate(combinations):
        np.add.at(packing_matrix[:, column], np.array(classes) - 1, 1)
    repeats = nonnegative_least_squares(
        packing_matrix, remaining[class_lengths].sum(axis=1).astype(float)
    )

    patterns = []
    for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        length_classes = class_lengths[np.array(combinations[column]) - 1]
        patterns += _fill_combination(
            length_classes, int(np.rint(repeats[column])), remaining
        )
    return patterns + list(_pack_greedily(remaining))


def integer_partitions(
    total: int, max_parts: int, min_part: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of `total` into at most `max_parts` non-decreasing parts."""
    yield (total,)
    if max_parts > 1:
        for first in range(min_part, total // 2 + 1):
            for rest in integer_partitions(total - first, max_parts - 1, first):
                yield first, *rest


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares with the Lawson-Hanson active set method.

    The solution has at most as many nonzero entries as `matrix` has rows.
    """
    active, values = np.zeros(0, int), np.zeros(0)
    tolerance = 1e-9 * np.abs(target).max(initial=1)
    norms = np.maximum(np.linalg.norm(matrix, axis=0), 1e-12)
    for _ in range(20 * len(target)):
        gain = (target - matrix[:, active] @ values) @ matrix / norms
        gain[active] = 0
        if gain.max() <= tolerance:
            break
        active = np.append(active, gain.argmax())
        values = np.append(values, 0)
        while True:
            columns = matrix[:, active]
            unconstrained = np.linalg.solve(columns.T @ columns, columns.T @ target)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                values = unconstrained
                break
            # Step towards the unconstrained solution until a value is zero, then drop its column.
            step_sizes = values[negative] / (values - unconstrained)[negative]
            values = values + step_sizes.min() * (unconstrained - values)
            drop_index = negative[step_sizes.argmin()]
            active = np.delete(active, drop_index)
            values = np.delete(values, drop_index).clip(0)
    solution = np.zeros(matrix.shape[1])
    solution[active] = values
    return solution


def _fill_combination(
    length_classes: np.ndarray, repeats: int, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Yield patterns that take the longest remaining piece from each of `length_classes`."""
    while repeats:
        lengths = Counter()
        for length_class in length_classes:
            length = next(
                (int(n) for n in length_class[::-1] if remaining[n] > lengths[n]), None
            )
            if length is None:
                return
            lengths[length] += 1
        n_sequences = _consume_pieces(lengths, remaining, repeats)
        repeats -= n_sequences
        yield PackingPattern(lengths, n_sequences, solved=True)


def _pack_greedily(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Pack with first-fit decreasing, repeating each pattern while enough pieces remain."""
    while remaining.any():
        lengths, capacity = Counter(), len(remaining) - 1
        candidates = np.flatnonzero(remaining)
        while len(candidates):
            length = int(candidates[-1])
            lengths[length] = int(min(remaining[length], capacity // length))
            capacity -= length * lengths[length]
            candidates = candidates[candidates < min(length, capacity + 1)]
        yield PackingPattern(
            lengths, _consume_pieces(lengths, remaining, remaining.max()), solved=False
        )


def _consume_pieces(lengths: Counter, remaining: np.ndarray, max_repeats: int) -> int:
    repeats = int(
        min(max_repeats, *(remaining[length] // n for length, n in lengths.items()))
    )
    for length, n in lengths.items():
        remaining[length] -= n * repeats
    return repeats
