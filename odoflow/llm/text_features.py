"""Features for the quality classifier: style statistics and byte and word distributions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from odoflow.llm.text_measures import byte_counts, compute_measures
from odoflow.llm.words import row_histograms, split_words

# Style features defined as (numerator, denominator) pairs of text metrics.
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_digits", "word_chars"),
    ("n_broken_chars", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("top_word_count", "n_words"),
    ("n_stutter_words", "n_words"),
    ("n_letter_words", "n_words"),
    ("n_capital_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_closed_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
)
_CHARACTER_CLASSES = (b".", b",", b"!?", b"aeiou", bytes(range(ord("A"), ord("Z") + 1)))
_WORD_BUCKETS = 256
_LOG_LENGTH_SCALE = 10
# Word count at which half of a feature's variance is assumed to be sampling noise.
_NOISY_WORDS = 50

N_STYLE_FEATURES = 1 + len(_RATIO_FEATURES) + len(_CHARACTER_CLASSES)
N_FEATURES = N_STYLE_FEATURES + 256 + _WORD_BUCKETS
FEATURE_DTYPE = "<f2"


def extract_text_features(chunk: pa.Array) -> np.ndarray:
    """Return a row per text: `N_STYLE_FEATURES` statistics, then byte and hashed-word distributions."""
    words = split_words(chunk)
    byte_hist = byte_counts(chunk)
    counts = compute_measures(chunk, words, byte_hist)
    ratios = [
        counts[num] / np.maximum(counts[denom], 1) for num, denom in _RATIO_FEATURES
    ]
    n_chars = np.maximum(counts["word_chars"], 1)
    ratios += [
        byte_hist[:, list(chars)].sum(axis=1) / n_chars for chars in _CHARACTER_CLASSES
    ]

    bucket = (words.hashes() % _WORD_BUCKETS).astype(np.int64)
    distributions = [
        np.sqrt(hist / np.maximum(hist.sum(axis=1, keepdims=True), 1))
        for hist in (
            byte_hist,
            row_histograms(words.row, bucket, len(chunk), _WORD_BUCKETS),
        )
    ]
    log_length = np.log1p(counts["n_words"]) / _LOG_LENGTH_SCALE
    return np.column_stack([log_length, *np.minimum(ratios, 1), *distributions]).astype(
        FEATURE_DTYPE
    )


@dataclass(frozen=True)
class Baseline:
    """Feature centres and style feature scales, fitted on trusted text."""

    centre: np.ndarray
    leeway: np.ndarray
    word_weight: float

    @classmethod
    def of(cls, features: np.ndarray, word_weight: float = 1) -> "Baseline":
        style = features[:, :N_STYLE_FEATURES].astype(np.float32)
        p05, median, p95 = np.quantile(style, [0.05, 0.5, 0.95], axis=0)
        centre = np.concatenate(
            [median, features[:, N_STYLE_FEATURES:].mean(axis=0, dtype=np.float32)]
        )
        scale = (p95 - p05) / 2 + 0.01
        return cls(centre.astype(np.float32), scale.astype(np.float32), word_weight)

    def departures(self, features: np.ndarray) -> np.ndarray:
        """Return deviations from the baseline as linear model inputs, with the intercept last.

        Each style feature yields two inputs, for high and low values, since either can indicate
        low-quality text.
        """
        features = features.astype(np.float32)
        n_words = np.expm1(features[:, :1] * _LOG_LENGTH_SCALE)
        deviations = features - self.centre
        deviations[:, 1:] *= np.sqrt(n_words / (n_words + _NOISY_WORDS))
        deviations[:, -_WORD_BUCKETS:] *= self.word_weight
        scaled_style = deviations[:, :N_STYLE_FEATURES] / self.leeway
        log_excess = np.log(np.maximum(np.hstack([scaled_style, -scaled_style]), 1))
        return np.hstack(
            [log_excess, deviations[:, N_STYLE_FEATURES:], np.ones_like(n_words)]
        )
