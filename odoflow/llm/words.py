"""Arrow and NumPy helpers for vectorized text processing inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Session config that limits the Arrow batch size to keep Python worker memory low.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Intermediate arrays are many times larger than the text. At this size they fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
_ROW_BYTES = 256


class Words(NamedTuple):
    """Dictionary-encoded words in input order, each with its row index and vocabulary index."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)[self.code]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_bytes`, replacing nulls with empty strings.

    Texts are never split, so a long text can produce a larger chunk.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:end]


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to chunks of `text` in an Arrow UDF. Other columns stay in the JVM."""

    @F.arrow_udf(return_type)
    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return apply_to_chunks(text.cast("string"))


def text_bytes(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's UTF-8 bytes and the byte offsets that delimit its texts."""
    _, offset_buffer, data = chunk.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(chunk) + 1, 8 * chunk.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(chunk: pa.Array) -> Words:
    """Tokenize each text on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(chunk)
    is_nonempty = pc.not_equal(pc.binary_length(token_lists.values), 0)
    encoded = token_lists.values.filter(is_nonempty).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    return Words(
        row_indices, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    )


def row_histograms(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int, n_values: int
) -> np.ndarray:
    """Count the occurrences of each value per row."""
    counts = np.bincount(row_indices * n_values + values, minlength=n_rows * n_values)
    return counts.reshape(n_rows, n_values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that mixes all bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype: str, width: int
) -> np.ndarray:
    """Deserialize the output of `to_binary` into a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(-1, width)
