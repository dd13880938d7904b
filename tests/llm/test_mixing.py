import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from odoflow.llm.corpus import read_corpus
from odoflow.llm.mixing import (
    MixConfig,
    mix_blocks,
    mix_documents,
    mixture_shares,
    permute_index,
    plan_mix,
)
from odoflow.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    STRESS_CONF,
    WORD_PATTERN,
    assert_no_python_udfs,
    documents,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

SMALL_BLOCKS_RECIPE = MixConfig(block_words=8, shard_blocks=40)
SOURCES = ("big", "big", "big", "", None, "Z", "ｅ", "🚗")


def compute_expected_targets(sizes):
    """Compute per-source targets, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = {source: 2 * sizes[source] for source in uncapped}
        over_cap = {
            source: cap
            for source, cap in over_cap.items()
            if weights[source] * words_per_weight > cap
        }
        if not over_cap:
            return capped | {
                source: weights[source] * words_per_weight for source in uncapped
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents in which each word encodes its document ID and position."""
    rng = random.Random(10)
    sizes = [rng.randrange(60) for _ in range(400)] + [5000]
    texts = [
        " \n".join(f"{doc_id}:{i}" for i in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    return with_colliding_columns(documents(spark, texts, SOURCES))


def test_query_meets_source_targets_without_python_udfs(spark, fleet, monkeypatch):
    result = assert_no_python_udfs(monkeypatch, lambda: mixture_shares(spark, fleet))
    shares = {row.doc_id: row for row in result.collect()}
    sizes = Counter()
    sampled = Counter()
    for doc in read_corpus(spark, fleet, "documents").collect():
        share = shares[doc.doc_id]
        assert (
            share.size == len(WORD_PATTERN.findall(doc.text))
            and 0 <= share.taken <= 2 * share.size
        )
        sizes[doc.source] += share.size
        sampled[doc.source] += share.taken
    expected_targets = compute_expected_targets(sizes)
    assert sampled == pytest.approx(expected_targets, abs=0.5)
    for share in shares.values():
        assert share.source_size == sizes[share.source]
        assert share.target == pytest.approx(expected_targets[share.source])


def test_block_and_document_mixing_sample_same_words(spark, docs):
    blocks = mix_blocks(docs, SMALL_BLOCKS_RECIPE).collect()
    assert sorted(block.shard * 40 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 8 for block in blocks) <= 2 * len(set(SOURCES))
    sampled, sizes = defaultdict(Counter), Counter()
    for block in blocks:
        sampled[block.source].update(block.words)
    originals = {doc.doc_id: doc for doc in docs.collect()}
    for doc in originals.values():
        sizes[doc.source] += len(doc.text.split())
    for source, target in compute_expected_targets(sizes).items():
        assert sampled[source].total() == pytest.approx(target, abs=0.5)
        assert len(sampled[source]) == min(sampled[source].total(), sizes[source])
        assert max(sampled[source].values()) <= 2

    mixed_df = mix_documents(docs, SMALL_BLOCKS_RECIPE)
    assert mixed_df.dtypes == docs.dtypes
    rows = mixed_df.collect()
    assert Counter(w for row in rows for w in row.text.split()) == sum(
        sampled.values(), Counter()
    )
    for row in rows:
        assert row.text in originals[row.doc_id].text
        assert (row.n_chars, row.words) == (len(row.text), "words")

    # Per-shard source counts should have the variance of multinomial sampling.
    is_big = np.array(
        [block.source == "big" for block in sorted(blocks, key=lambda b: b.shard)]
    )
    counts = is_big[: len(blocks) // 40 * 40].reshape(-1, 40).sum(axis=1)
    assert counts.var() == pytest.approx(40 * is_big.var(), rel=0.5)


def test_mix_plan_is_deterministic_regardless_of_partitioning(spark, docs):
    spans = collect_sorted_rows(plan_mix(docs, SMALL_BLOCKS_RECIPE).spans)
    with session_settings(spark, STRESS_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                plan_mix(docs.repartition(7), SMALL_BLOCKS_RECIPE).spans
            )
            == spans
        )


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_produces_uncorrelated_permutations(spark, size):
    permuted_cols = (
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    )
    first, second = zip(*spark.range(size).select(*permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 1000
        or np.abs(np.corrcoef([range(size), first, second]) - np.eye(3)).max() < 0.12
    )


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "a b", "a b", "c"], ids=[*range(6), 6, 6, None]
    )
    upsampled_df = mix_documents(docs, MixConfig(budget=5))
    expected = [*enumerate([*EDGE_CASE_TEXTS, "a b"])][3:]
    assert collect_sorted_rows(upsampled_df["doc_id", "text"]) == sorted(expected * 2)
    assert mix_documents(documents(spark, [None, ""], (None,))).collect() == []
    assert mix_blocks(documents(spark, [])).collect() == []
