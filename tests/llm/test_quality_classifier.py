import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from odoflow.llm.corpus import read_corpus
from odoflow.llm.pu_learning import acceptance, estimate_prior, minimise_risk, sigmoid
from odoflow.llm.quality_classifier import (
    drop_low_quality,
    is_held_out,
    quality_scores,
    train_on_labels,
    train_quality_model,
)
from odoflow.llm.text_features import extract_text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    table,
    with_colliding_columns,
)


def score_texts(spark, model, texts):
    scored = documents(spark, texts).select("doc_id", model.score(F.col("text")))
    return np.array([score for _, score in sorted(scored.collect())])


def test_predicts_held_out_labels(spark, fleet):
    scored = quality_scores(spark, fleet).toPandas()
    assert len(scored) == read_corpus(spark, fleet, "documents").count()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    labelled = scored.merge(read_corpus(spark, fleet, "labels").toPandas())
    acceptance_rates = labelled[labelled.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1
    assert scored.class_prior[0] == pytest.approx(labelled.quality.mean(), abs=0.08)


def test_training_uses_only_text_and_positive_training_labels(spark, small_fleet):
    docs, labels = (
        read_corpus(spark, small_fleet, name) for name in ("documents", "labels")
    )
    quality = F.col("quality")
    perturbed_quality = F.when(is_held_out(F.col("doc_id")), 1 - quality).when(
        quality == 1, 1
    )
    model = train_on_labels(docs, labels)
    retrained = train_on_labels(
        docs.select("doc_id", "text").repartition(5),
        labels.withColumn("quality", perturbed_quality),
    )
    assert retrained.prior == model.prior and np.array_equal(
        retrained.weights, model.weights
    )


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_class_prior_estimate_uses_data_beyond_the_sample(spark, share):
    rng = random.Random(4)
    unlabelled = [
        (prose if n < 1500 * share else junk)(rng, rng.randrange(60, 200))
        for n in range(1500)
    ]
    positives = [prose(rng, rng.randrange(60, 200)) for _ in range(500)]
    model = train_quality_model(
        documents(spark, positives), documents(spark, unlabelled), sample_size=400
    )
    assert share - 0.08 < model.prior < share + 0.02

    # The last text is corrupted only after a long clean prefix.
    good_texts, bad_texts = (
        [generate(rng, 150) for _ in range(50)] for generate in (prose, junk)
    )
    bad_texts.append(prose(rng, 5000) + prose(rng, 100_000).upper().replace(" ", "!! "))
    assert (
        score_texts(spark, model, good_texts).min()
        >= 0.7
        > score_texts(spark, model, bad_texts).max()
    )


def test_weights_minimise_risk_over_all_unlabelled_texts(spark):
    rng = random.Random(7)
    positives = [prose(rng, 100) for _ in range(60)]
    unlabelled = [(prose if n < 900 else junk)(rng, 100) for n in range(1000)]
    model = train_quality_model(
        documents(spark, positives), documents(spark, unlabelled), sample_size=60
    )

    x_positive, x_unlabelled = (
        model.baseline.departures(
            extract_text_features(pa.array(texts, pa.large_string()))
        )
        for texts in (positives, unlabelled)
    )
    optimal_weights = minimise_risk(
        x_positive, lambda w: acceptance(x_unlabelled, w), model.prior, model.weights
    )
    assert (
        np.abs(
            sigmoid(x_unlabelled @ optimal_weights)
            - sigmoid(x_unlabelled @ model.weights)
        ).max()
        < 0.02
    )


@pytest.mark.parametrize("share, word_weight", [(0.3, 1), (0.15, 3)])
def test_separates_classes_by_vocabulary_alone(spark, share, word_weight):
    rng = random.Random(5)
    topic_words = [prose(rng, 12).lower().rstrip(".").split() for _ in range(2)]

    def generate_texts(topic, count):
        texts = (prose(rng, 150).split(" ") for _ in range(count))
        return [
            " ".join(
                rng.choice(topic_words[topic]) if rng.random() < share else word
                for word in text
            )
            for text in texts
        ]

    unlabelled = documents(spark, generate_texts(0, 700) + generate_texts(1, 300))
    model = train_quality_model(
        documents(spark, generate_texts(0, 300)), unlabelled, word_weight=word_weight
    )
    assert (score_texts(spark, model, generate_texts(0, 100)) >= 0.7).mean() > 0.95
    assert (score_texts(spark, model, generate_texts(1, 100)) >= 0.7).mean() < 0.05


def test_negative_class_risk_estimate_stays_non_negative():
    # With far more noise features than rows, the unbiased risk alone would approach -prior.
    features = np.random.default_rng(0).normal(size=(200, 500))
    features[:, -1] = 1
    x_positive, x_unlabelled = np.split(features, 2)
    weights = minimise_risk(
        x_positive, lambda w: acceptance(x_unlabelled, w), 0.6, np.zeros(500)
    )
    assert (
        acceptance(x_unlabelled, weights).value
        - 0.6 * acceptance(x_positive, weights).value
        > -0.05
    )
    counts = np.array([0, 10**6, 10**6]), np.array([3 * 10**6, 10**6, 10**6])
    assert estimate_prior(*counts) == pytest.approx(0.4, abs=0.001)


def test_handles_edge_case_rows(spark):
    rng = random.Random(6)
    duplicate_text = junk(rng, 80)
    texts = [prose(rng, 80) for _ in range(120)] + [junk(rng, 80) for _ in range(40)]
    ids = [*range(160), *[500] * 100, None, None, 501, 502, 503, 504, 1]
    docs = documents(
        spark, [*texts, *[duplicate_text] * 100, *EDGE_CASE_TEXTS, texts[1]], ids=ids
    )
    docs = with_colliding_columns(docs)
    label_rows = [(n, 1) for n in range(80)] + [
        (1, 1),
        (None, 1),
        (130, None),
        (9999, 1),
    ]
    labels = with_colliding_columns(
        table(spark, label_rows, "doc_id long, quality int")
    )

    model = train_on_labels(docs, labels)
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert scores[0] == scores[1] and ((scores >= 0) & (scores <= 1)).all()
    filtered = drop_low_quality(docs, model)
    assert filtered.schema == docs.schema
    assert sorted(
        row.doc_id for row in filtered.where("doc_id <= 500").collect()
    ) == sorted([*range(120), 1])
    assert drop_low_quality(
        docs, train_on_labels(docs, labels.limit(0))
    ).count() == len(ids)
    assert (
        drop_low_quality(
            docs.limit(0), train_on_labels(docs.limit(0), labels)
        ).collect()
        == []
    )
