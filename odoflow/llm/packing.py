"""Pack documents into training sequences with little padding.

A document is split only if it exceeds the context window. Spark counts the pieces by length,
`pack_plan` turns that histogram into patterns, and each piece is assigned to a sequence by its rank
among pieces of the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.llm.corpus import read_corpus
from odoflow.llm.pack_plan import PackingPattern, plan_patterns
from odoflow.llm.running import random_salt, with_preceding
from odoflow.llm.tokenizing import Encoding, tokenize_pieces
from odoflow.llm.words import SMALL_ARROW_BATCH_CONF
from odoflow.operators.lookup import find_hot_values
from odoflow.session import session_settings
from odoflow.sources.scratch import materialize

DEFAULT_CONTEXT_WINDOW = 2048
DEFAULT_PACKING_DEPTH = 3

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
    "sequence_tokens",
)


def assign_pieces_to_sequences(
    pieces: DataFrame,
    window: int = DEFAULT_CONTEXT_WINDOW,
    depth: int = DEFAULT_PACKING_DEPTH,
) -> DataFrame:
    """Add `sequence_id`, `offset`, `sequence_tokens` and `padded_length` to `tokenize_pieces` rows.

    Sequence ids start at 0, and offsets leave no gaps. A sequence is padded to the window unless
    its length is a power of two. Duplicate pieces are each assigned, and empty input returns no
    rows. Sequences with the same pattern have consecutive ids, so shuffle them for training.
    """
    return _place(_materialize_pieces(pieces), window, depth).drop(
        "_content", "_serial"
    )


def pack_documents(
    docs: DataFrame,
    window: int = DEFAULT_CONTEXT_WINDOW,
    encoding: Encoding = Encoding(),
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, padded `ids` and piece metadata.

    `ids` holds little-endian unsigned integers of `encoding.id_bytes` bytes. The arrays `doc_ids`,
    `starts` and `lengths` describe the pieces in order, for attention masks and provenance. A null
    or empty text is packed as just its end token, and rows are not deduplicated. Columns other than
    `doc_id` and `text` are ignored, and empty input returns no sequences.

    A piece that fills the window becomes its own sequence and skips the shuffle. Sequence ids are
    therefore unique but not consecutive: odd for full-window pieces and even for the rest.
    """
    pieces = _materialize_pieces(tokenize_pieces(docs, window, encoding))
    is_full = F.col("length") == window
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    packed = (
        _place(pieces.filter(~is_full), window, DEFAULT_PACKING_DEPTH)
        .withColumn("sequence_id", 2 * F.col("sequence_id"))
        .groupBy("sequence_id", "sequence_tokens", "padded_length")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    )
    full_pieces = pieces.filter(is_full).withColumn("offset", F.lit(0).cast("long"))
    full_pieces = full_pieces.select(
        2 * F.col("_serial") + 1, "length", "length", F.array(piece)
    )
    padding = F.lit(pad_id.to_bytes(encoding.id_bytes, "little") * window)
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    n_bytes = (F.col("padded_length") * encoding.id_bytes).cast("int")
    return packed.union(full_pieces).select(
        "sequence_id",
        F.col("sequence_tokens").alias("n_tokens"),
        F.substring(ids, 1, n_bytes).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("starts"),
        F.col("pieces.length").alias("lengths"),
    )


def _materialize_pieces(pieces: DataFrame) -> DataFrame:
    """Add a content hash and a unique row id to each piece, materializing to keep ids stable."""
    key_columns = {
        "_content": F.xxhash64(*pieces.columns),
        "_serial": F.monotonically_increasing_id(),
    }
    with session_settings(pieces.sparkSession, SMALL_ARROW_BATCH_CONF):
        return materialize(
            pieces.withColumns(key_columns), "pieces", compression="zstd"
        )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add each piece's `rank` among pieces of the same length.

    The ordering has no ties, so ranks are deterministic across task retries. Heavily duplicated
    pieces are salted by row id to spread them across slices and avoid skew.
    """
    content_hash = F.col("_content")
    salt = F.when(
        content_hash.isin(find_hot_values(pieces, content_hash)), F.col("_serial")
    )
    n_same_length = F.get(F.lit(histogram), F.col("length").cast("int"))
    salted = pieces.withColumn("slice", random_salt(n_same_length, content_hash, salt))
    return with_preceding(salted, "length", [content_hash, "_serial"], rank=F.lit(1))


def _place(pieces: DataFrame, window: int, depth: int) -> DataFrame:
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} ids does not fit a window of {window}"
            )
        histogram[length] = count

    ranked = _rank_within_length(pieces, histogram)
    # Safe to broadcast: patterns exhaust lengths in turn, so the window alone bounds this table.
    placements = F.broadcast(
        _build_placements(pieces.sparkSession, plan_patterns(histogram, depth))
    )
    assigned = ranked.join(placements, "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    n_tokens = F.col("sequence_tokens")
    return assigned.select(
        *pieces.columns,
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
        n_tokens,
        F.when(F.bit_count(n_tokens) == 1, n_tokens)
        .otherwise(window)
        .alias("padded_length"),
    )


def _build_placements(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Return the rank range, first sequence and first offset for each length in each pattern."""
    rows, n_placed, n_sequences = [], Counter(), 0
    for lengths, repeats, _ in patterns:
        offset, n_tokens = 0, sum(lengths.elements())
        for length, n in lengths.items():
            first_rank = n_placed[length]
            n_placed[length] += n * repeats
            rows.append(
                (
                    length,
                    first_rank,
                    n_placed[length] - 1,
                    n,
                    n_sequences,
                    offset,
                    n_tokens,
                )
            )
            offset += n * length
        n_sequences += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_PLACEMENT_COLUMNS, columns))))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence assignment, with a checksum instead of token ids."""
    pieces = tokenize_pieces(
        read_corpus(spark, data_dir, "documents"), DEFAULT_CONTEXT_WINDOW
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
