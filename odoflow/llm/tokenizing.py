"""Tokenize full documents and split the token ids into pieces that fit a context window."""

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odoflow.llm.words import iter_text_chunks, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 1 << 20
# Word cache limits: number of entries and maximum bytes per word.
_MEMO_WORDS, _MEMO_WORD_BYTES = 400_000, 32
_PUNCTUATION = b".,;:!?"
# A run of Latin or Cyrillic letters needs no pre-tokenization and is passed directly to the model.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]


@dataclass(frozen=True)
class Encoding:
    """Tokenizer settings: the `tokenizers` file, end-of-document token id and bytes per id.

    The path defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. With `special_as_text`, special
    tokens that appear literally in a document are encoded as ordinary text.
    """

    path: str | None = None
    end_id: int = 1
    id_bytes: int = 4
    special_as_text: bool = False

    def definition(self) -> str:
        path = self.path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        definition = Path(path).read_text(encoding="utf-8")
        n_ids = max(Tokenizer.from_str(definition).get_vocab_size(), self.end_id + 1)
        if n_ids > 256**self.id_bytes:
            raise ValueError(
                f"{n_ids} token ids do not fit into {self.id_bytes} bytes each"
            )
        return definition


class MemoizedTokenizer:
    """A tokenizer wrapper that caches token ids per distinct word without changing the output.

    Byte-level BPE never merges across the boundaries found by `_word_starts`. Other tokenizer
    types receive full texts.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.model = self.tokenizer.model
        self.by_word = _splits_into_words(json.loads(definition))
        self.memo: dict[bytes, bytes] = {}

    def encode(self, chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's concatenated token ids and the offsets that delimit each text."""
        data, text_offsets = text_bytes(chunk)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[:-1] = _word_starts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False))
        id_bytes, word_offsets = text_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        ids = id_bytes.view(np.uintc)
        return (
            ids,
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ids.itemsize,
        )

    def _ids_of(self, words: Sequence[bytes]) -> list[bytes]:
        # Evict the newest entries, since the oldest are mostly common words.
        if len(self.memo) > _MEMO_WORDS:
            for _ in range(len(self.memo) - _MEMO_WORDS * 3 // 4):
                self.memo.popitem()
        return [
            ids or self._learn(word)
            for word, ids in zip(words, map(self.memo.get, words))
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self.by_word and _PLAIN_WORD_PATTERN.fullmatch(text):
            byte_level_text = word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            ids = [token.id for token in self.model.tokenize(byte_level_text)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(word) <= _MEMO_WORD_BYTES:
            self.memo[word] = packed
        return packed


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which the byte-level pre-tokenizer always starts a new word.

    These are a space or newline after a visible character, a visible character after such a
    newline, and punctuation after an ASCII letter.
    """

    def lag(mask: np.ndarray) -> np.ndarray:
        return np.concatenate([[False], mask])[:-1]

    one_byte = (data > 0x20) & (data < 0x7F)
    two_bytes = (data > 0xC2) & (data < 0xE0)
    after_visible = lag(one_byte | lag(two_bytes))
    newlines = after_visible & (data == 0x0A)
    letters = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    punctuation = np.logical_or.reduce([data == byte for byte in _PUNCTUATION])
    spaces = after_visible & (data == 0x20)
    return (
        spaces
        | newlines
        | (lag(newlines) & (one_byte | two_bytes))
        | (lag(letters) & punctuation)
    )


def _splits_into_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            set(token["content"].encode()).isdisjoint(b" \n" + _PUNCTUATION)
            for token in added_tokens
        )
    )


def tokenize_pieces(
    docs: DataFrame,
    window_size: int,
    encoding: Encoding = Encoding(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, append the end-of-document id and split every `window_size` tokens.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and
    `ids` (packed little-endian unsigned integers). A null or empty text yields only the
    end-of-document id. Duplicate rows and rows with a null id are tokenized like any other.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).cast("string")
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": encoding.definition()}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which also preserves the word cache.
        state = broadcast_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = MemoizedTokenizer(
                state["definition"], encoding.special_as_text
            )
        for batch in batches:
            row_offset = 0
            for chunk in iter_text_chunks(batch[1], _CHUNK_BYTES):
                ids, offsets = state["tokenizer"].encode(chunk)
                ids = np.insert(ids, offsets[1:], encoding.end_id).astype(
                    f"<u{encoding.id_bytes}"
                )
                yield _pieces(
                    batch[0].slice(row_offset, len(chunk)),
                    ids,
                    np.diff(offsets) + 1,
                    window_size,
                )
                row_offset += len(chunk)

    piece_schema = "start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(
        tokenize_partition, f"doc_id {texts.dtypes[0][1]}, {piece_schema}"
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window_size: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // window_size)
    row_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    start = (
        np.arange(len(row_idx)) - (np.cumsum(n_pieces) - n_pieces)[row_idx]
    ) * window_size
    length = np.minimum(doc_lengths[row_idx] - start, window_size)
    packed_ids = [piece.tobytes() for piece in np.split(ids, np.cumsum(length))[:-1]]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[row_idx].astype(np.int64),
            "ids": pa.array(packed_ids, pa.binary()),
        }
    )
