"""A text quality classifier trained without negative examples.

The model learns from trusted positives and unlabelled web text by minimising the non-negative PU
risk in `pu_learning`. Features are extracted once, and an initial model is fitted on bounded
samples. The class prior is estimated over the full corpus, and the unlabelled risk is recomputed
over the full corpus until the weights converge. Texts are deduplicated so that a heavily repeated
text cannot be mistaken for a class.

A score depends on the full, untruncated text and on no other column. Identical texts get the same
score, a null text is scored as an empty string, and an empty input returns no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.llm.corpus import bounded_sample, read_corpus
from odoflow.llm.pu_learning import (
    NegativeRisk,
    acceptance,
    estimate_prior,
    fit_ranker,
    minimise_risk,
    sigmoid,
)
from odoflow.llm.text_features import (
    FEATURE_DTYPE,
    N_FEATURES,
    Baseline,
    extract_text_features,
)
from odoflow.llm.words import from_binary, map_text_chunks, to_binary
from odoflow.operators.lookup import lookup_join
from odoflow.sources.scratch import materialize, scratch_scope

SAMPLE_SIZE = 10_000
MIN_SCORE = 0.7

_SCORE_BINS = 256
_CHUNK_ROWS = 500
# The rankers score positives near 0.5; shift the intercept so the initial weights accept them.
_INITIAL_MARGIN = 2.0
# Training has converged once the relative weight change per corpus pass is at most this value.
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class QualityModel:
    """A linear model over a text's feature deviations from the trusted `baseline`."""

    baseline: Baseline | None = None
    weights: np.ndarray | None = None
    prior: float = 1.0

    def score(self, text: Column) -> Column:
        """Score text from 0 (worst) to 1 (best), treating null as empty. Always 1 if untrained."""
        if self.weights is None:
            return F.lit(1.0)
        return map_text_chunks(self._score_chunk, "double", text)

    def _score_chunk(self, chunk: pa.Array) -> pa.Array:
        inputs = self.baseline.departures(extract_text_features(chunk))
        return pa.array(sigmoid((inputs * self.weights).sum(axis=1)))


def train_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    text_column: str = "text",
    sample_size: int = SAMPLE_SIZE,
    word_weight: float = 1,
) -> QualityModel:
    """Train a model on full texts. Positives should be representative of good unlabelled texts.

    Features for at most `sample_size` texts from each input are collected to the driver. If either
    input is empty, the returned model is untrained and accepts everything.

    By default style outweighs vocabulary. Raise `word_weight` to about 3 when low-quality text
    differs only in some of its words; the model then also penalises topics absent from the positives.
    """
    with scratch_scope():
        features = _extract_distinct_features(positives, unlabelled, text_column)
        return _fit_model(
            materialize(features, "features", compression="zstd"),
            sample_size,
            word_weight,
        )


def _fit_model(texts: DataFrame, sample_size: int, word_weight: float) -> QualityModel:
    n_trusted, n_web = texts.agg(F.count_if("trusted"), F.count_if("web")).first()
    if not n_trusted or not n_web:
        return QualityModel()

    trusted, trusted_fold = _sample_features(
        texts.filter("trusted"), n_trusted, sample_size
    )
    web, web_fold = _sample_features(texts.filter("web"), n_web, sample_size)
    baseline = Baseline.of(trusted, word_weight)
    trusted, web = (
        np.vstack([*map(baseline.departures, _chunk_sample(sample))])
        for sample in (trusted, web)
    )
    aggregate_corpus = partial(_sum_over_corpus, texts.filter("web"), baseline)

    # Two-fold cross-fitting: score each fold with a ranker trained on the other fold.
    rankers = np.array(
        [fit_ranker(trusted[trusted_fold != k], web[web_fold != k]) for k in (0, 1)]
    )
    histogram_fn = partial(_held_out_histogram, rankers)
    prior = estimate_prior(
        histogram_fn(trusted, trusted_fold), aggregate_corpus(histogram_fn)
    )

    initial_weights = rankers.mean(axis=0)
    initial_weights[-1] += _INITIAL_MARGIN
    warm_start = minimise_risk(
        trusted, partial(acceptance, web), prior, initial_weights
    )

    def compute_corpus_risk(weights: np.ndarray) -> np.ndarray:
        return (
            aggregate_corpus(lambda inputs, _: _total_negative_risk(weights, inputs))
            / n_web
        )

    def refit(weights: np.ndarray) -> np.ndarray:
        return minimise_risk(
            trusted,
            _bias_corrected_risk(web, weights, compute_corpus_risk(weights)),
            prior,
            weights,
        )

    return QualityModel(baseline, _refit_until_converged(refit, warm_start), prior)


def _refit_until_converged(refit: Callable, weights: np.ndarray) -> np.ndarray:
    """Run damped fixed-point iteration on `refit` until the weights converge.

    A refit overshoots for texts missing from the sample, so the step size is halved on oscillation.
    Otherwise it decays slowly, which guarantees termination.
    """
    step_size, delta = 1.0, refit(weights) - weights
    while step_size * np.linalg.norm(delta) > _CONVERGENCE_TOLERANCE * np.linalg.norm(
        weights
    ):
        weights = weights + step_size * delta
        prev_delta = delta
        delta = refit(weights) - weights
        is_oscillating = delta @ prev_delta < 0 and 2 * np.linalg.norm(
            delta
        ) > np.linalg.norm(prev_delta)
        step_size *= 0.5 if is_oscillating else 0.9
    return weights + step_size * delta


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic 25% holdout set whose labels are never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Train with up to `sample_size` non-holdout documents of `quality` 1 as the positives.

    All documents form the unlabelled set. Labels of 0 or null are ignored.
    """
    texts = docs.select("doc_id", "text")
    positive_ids = labels.filter(
        (F.col("quality") == 1) & ~is_held_out(F.col("doc_id"))
    ).select("doc_id")
    matched_ids = positive_ids.intersect(texts.select("doc_id").distinct())
    sampled_ids = materialize(
        matched_ids.orderBy(F.xxhash64("doc_id")).limit(sample_size), "trusted"
    )
    positives = lookup_join(texts, sampled_ids, "doc_id", how="left_semi")
    return train_quality_model(positives, texts, sample_size=sample_size)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged and with duplicates preserved."""
    return docs.filter(model.score(F.col(text_column)) >= min_score)


def _extract_distinct_features(
    positives: DataFrame, unlabelled: DataFrame, text_column: str
) -> DataFrame:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    combined = positives.select(text, F.lit(True).alias("trusted"))
    combined = combined.union(unlabelled.select(text, F.lit(False)))
    features = map_text_chunks(
        lambda chunk: to_binary(extract_text_features(chunk)), "binary", F.col("text")
    )
    return (
        combined.select(
            F.xxhash64("text").alias("key"), "trusted", features.alias("features")
        )
        .groupBy("key", "features")
        .agg(F.max("trusted").alias("trusted"), F.max(~F.col("trusted")).alias("web"))
    )


def _unpack_features(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_binary(rows["features"], FEATURE_DTYPE, N_FEATURES),
        rows["key"].to_numpy() % 2,
    )


def _sample_features(
    texts: DataFrame, n_texts: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_features(
        bounded_sample(
            texts.select("key", "features"), n_texts, "key", sample_size
        ).toArrow()
    )


def _chunk_sample(sample: np.ndarray) -> list[np.ndarray]:
    """Split a sample into chunks to keep intermediate arrays small."""
    return np.split(sample, range(_CHUNK_ROWS, len(sample), _CHUNK_ROWS))


def _sum_over_corpus(
    texts: DataFrame, baseline: Baseline, summary: Callable
) -> np.ndarray:
    """Sum the fixed-length vectors that `summary` computes from each batch's inputs and fold ids."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, fold_ids in map(_unpack_features, batches):
            values = summary(baseline.departures(features), fold_ids).astype(np.float64)
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    partial_sums = texts.select("key", "features").mapInArrow(
        summarise_batches, "place long, value double"
    )
    return np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("place").sum("value").collect())
        ]
    )


def _held_out_histogram(
    rankers: np.ndarray, inputs: np.ndarray, half: np.ndarray
) -> np.ndarray:
    margins = inputs @ rankers.T.astype(inputs.dtype)
    return np.histogram(
        sigmoid(margins[np.arange(len(half)), half]), _SCORE_BINS, (0, 1)
    )[0]


def _total_negative_risk(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    # Use float64 so that the total does not depend on how the rows are batched.
    return np.hstack(acceptance(inputs.astype(np.float64), weights)) * len(inputs)


def _bias_corrected_risk(
    sample: np.ndarray, ref_weights: np.ndarray, corpus_risk: np.ndarray
) -> Callable:
    """Linearly correct the sample risk to match the corpus value and gradient at `ref_weights`."""
    sample_risk = sum(
        _total_negative_risk(ref_weights, chunk) for chunk in _chunk_sample(sample)
    ) / len(sample)
    correction = np.round(corpus_risk - sample_risk, 9)
    value_offset = correction[0]
    grad_offset = correction[1:]

    def compute_corrected_risk(weights: np.ndarray) -> NegativeRisk:
        value, gradient = acceptance(sample, weights)
        return NegativeRisk(
            value + value_offset + grad_offset @ (weights - ref_weights),
            gradient + grad_offset,
        )

    return compute_corrected_risk


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the positives outside the holdout set."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_on_labels(docs, read_corpus(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scored.withColumns(
        {"predicted": predicted, "class_prior": F.lit(model.prior)}
    )
