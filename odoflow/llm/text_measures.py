"""Exact metrics over full texts, shared by the quality rules and the classifier."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from odoflow.llm.corpus import WORD_PATTERN
from odoflow.llm.words import (
    Words,
    row_histograms,
    map_text_chunks,
    split_words,
    text_bytes,
)

MEASURES = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "the characters #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of three words that the text has twice or more",
    "n_digits": "the characters 0-9",
    "n_broken_chars": "control characters other than white space, and replacement characters",
    "n_distinct_words": "different words",
    "top_word_count": "uses of the most frequent word",
    "n_stutter_words": "words that equal the word before",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words of two or more characters whose letters are all capitals",
    "n_short_words": "words of at most three characters",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end a sentence",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

_WHITE_SPACE = list(b" \t\n\v\f\r")
_CONTINUATION_BYTES = range(0x80, 0xC0)
_BYTE_CLASSES = {
    "word_chars": np.setdiff1d(range(256), [*_WHITE_SPACE, *_CONTINUATION_BYTES]),
    "n_symbols": list(b"#*$%&|<>"),
    "n_digits": list(b"0123456789"),
    "n_broken_chars": np.setdiff1d([*range(0x20), 0x7F], _WHITE_SPACE),
}
_LINE_PATTERNS = {
    "n_closed_lines": r"""[.!?。！？]["'”’»)]*\s*$""",
    "n_bullet_lines": r"^\s*([•‣◦▪]|[-*]\s)",
    "n_ellipsis_lines": r"(\.\.\.|…)\s*$",
}


def measure_text(text: Column) -> Column:
    """Return a struct of all `MEASURES`. Null and empty texts yield all zeros."""
    return map_text_chunks(
        _measure_chunk, ", ".join(f"{name} long" for name in MEASURES), text
    )


def byte_counts(chunk: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(chunk)
    return row_histograms(
        np.repeat(np.arange(len(chunk)), np.diff(offsets)), data, len(chunk), 256
    )


def compute_measures(
    chunk: pa.Array, words: Words, byte_hist: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the `MEASURES` of a chunk from its words and its `byte_counts`."""
    counts = {
        name: byte_hist[:, byte_values].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    counts["n_broken_chars"] += pc.count_substring_regex(chunk, "�").to_numpy()
    counts |= _word_counts(words, len(chunk)) | _line_counts(chunk)
    return {name: counts[name] for name in MEASURES}


def _measure_chunk(chunk: pa.Array) -> pa.Array:
    counts = compute_measures(chunk, split_words(chunk), byte_counts(chunk))
    return pa.StructArray.from_arrays(list(counts.values()), list(counts))


def _word_counts(words: Words, n_rows: int) -> dict[str, np.ndarray]:
    row_idx, word_ids, vocabulary = words

    # Factorize (text, word), then (id, next word) twice, to get exact trigram ids without hashing.
    term_ids = pd.factorize(row_idx * len(vocabulary) + word_ids)[0]
    bigram_ids = pd.factorize(term_ids[:-1] * len(vocabulary) + word_ids[1:])[0]
    starts = np.flatnonzero(
        (np.bincount(bigram_ids)[bigram_ids[:-1]] > 1) & (row_idx[:-2] == row_idx[2:])
    )
    trigram_ids = pd.factorize(
        bigram_ids[starts] * len(vocabulary) + word_ids[starts + 2]
    )[0]
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(row_idx), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True

    term_counts = np.bincount(term_ids)
    term_row_idx = np.empty(len(term_counts), np.int64)
    term_row_idx[term_ids] = row_idx
    top_word_count = np.zeros(n_rows, np.int64)
    np.maximum.at(top_word_count, term_row_idx, term_counts)

    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    is_uppercase = np.asarray(pc.utf8_is_upper(vocabulary)) & (word_lengths > 1)
    rows_by_metric = {
        "n_words": row_idx,
        "n_repeat_words": row_idx[is_repeated],
        "n_distinct_words": term_row_idx,
        "n_stutter_words": row_idx[1:][term_ids[1:] == term_ids[:-1]],
        "n_letter_words": row_idx[
            np.asarray(pc.match_substring_regex(vocabulary, r"\pL"))[word_ids]
        ],
        "n_capital_words": row_idx[is_uppercase[word_ids]],
        "n_short_words": row_idx[(word_lengths <= 3)[word_ids]],
    }
    counts = {
        name: np.bincount(rows, minlength=n_rows)
        for name, rows in rows_by_metric.items()
    }
    return counts | {"top_word_count": top_word_count}


def _line_counts(chunk: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(chunk, "\n")
    has_word = pc.match_substring_regex(lines_per_text.values, WORD_PATTERN)
    lines = lines_per_text.values.filter(has_word)
    row_idx = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    line_ids = lines.dictionary_encode().indices.to_numpy()

    is_duplicate = pd.Index(row_idx * len(lines) + line_ids).duplicated()
    rows_by_metric = {"n_lines": row_idx, "n_dup_lines": row_idx[is_duplicate]}
    for name, pattern in _LINE_PATTERNS.items():
        rows_by_metric[name] = row_idx[
            np.asarray(pc.match_substring_regex(lines, pattern))
        ]
    return {
        name: np.bincount(rows, minlength=len(chunk))
        for name, rows in rows_by_metric.items()
    }
