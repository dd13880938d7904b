"""Batched shingling and SuperMinHash signatures (Ertl, arXiv:1706.05698)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from odoflow.llm.words import iter_text_chunks, mix64, split_words

# The SplitMix64 increment, also used as the odd multiplier of the shingle hash.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_EMPTY_SLOT = np.iinfo(np.int64).max
_FRACTION_BITS = 40


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer than `shingle_size` words yields one shingle; one with no words yields none.
    """
    return [
        shingles
        for chunk in iter_text_chunks(texts)
        for shingles in _shingle_chunk(chunk, shingle_size)
    ]


def _shingle_chunk(chunk: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(chunk))
    n_words = np.bincount(words.row, minlength=len(chunk))

    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded = np.zeros(len(words.row) + shingle_size * (len(chunk) + 1), np.uint64)
    padded[np.arange(len(words.row)) + shingle_size * words.row] = words.hashes()
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        hashes = (
            hashes * np.uint64(_GOLDEN_GAMMA) + padded[shift : shift - shingle_size]
        )
    hashes = mix64(hashes)

    starts = np.cumsum(n_words + shingle_size) - n_words - shingle_size
    ends = starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def element_draws(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's pseudorandom fraction and swap index in [rank, n_slots) for a rank."""
    bits = mix64(elements + np.uint64((rank + 1) * _GOLDEN_GAMMA % 2**64))
    swap_idx = ((bits >> _FRACTION_BITS) * np.uint64(n_slots - rank)) >> (
        64 - _FRACTION_BITS
    )
    return bits.view(np.int64) & (2**_FRACTION_BITS - 1), swap_idx.view(np.int64) + rank


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Return `n_slots` values per set. The fraction of matching slots estimates Jaccard similarity.

    Each element permutes the slots with its own Fisher-Yates shuffle and gives the slot of rank j
    a candidate value of j plus a random fraction. Each slot keeps its minimum. An element assigns
    each rank to only one slot, so the slots are negatively correlated, which lowers the variance.
    A set terminates early at the rank that fills its last slot, since later values are all larger.
    """
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT)
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    set_idx = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])

    def update_slots(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_idx * n_slots + slots, values)
        first, last = set_idx[0], set_idx[-1]
        return (signatures[first : last + 1].max(axis=1) == _EMPTY_SLOT)[
            set_idx - first
        ]

    if not len(elements):
        return signatures
    # Long texts finish after rank 0, so allocate permutations only for the remaining elements.
    fraction, swap_idx = element_draws(elements, 0, n_slots)
    is_active = update_slots(swap_idx, fraction)
    elements, set_idx = elements[is_active], set_idx[is_active]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * n_slots
    permutations[offsets + swap_idx[is_active]] = 0

    for rank in range(1, n_slots):
        if not len(elements):
            break
        fraction, swap_idx = element_draws(elements, rank, n_slots)
        slots = permutations[offsets + swap_idx]
        permutations[offsets + swap_idx] = permutations[offsets + rank]
        is_active = update_slots(slots, (rank << _FRACTION_BITS) + fraction)
        if not is_active.all():
            elements, set_idx, offsets = (
                elements[is_active],
                set_idx[is_active],
                offsets[is_active],
            )
    return signatures
