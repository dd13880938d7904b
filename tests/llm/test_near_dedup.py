import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from odoflow.llm import near_dedup
from odoflow.llm.corpus import read_corpus
from odoflow.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_documents,
    find_near_duplicate_groups,
)
from odoflow.llm.superminhash import element_draws, compute_signatures
from odoflow.llm.tiles import deal_tiles, candidate_pair_mask
from odoflow.llm.union_find import connected_components
from odoflow.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    STRESS_CONF,
    documents,
    prose,
    table,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(texts_by_id):
    """Return the expected rows using the exact Jaccard similarity of all pairs sharing a shingle."""
    shingles_by_id = {}
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in texts_by_id}

    def find(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, text in texts_by_id.items():
        words = (text or "").encode().lower().split()
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for other_id, n_shared in Counter(
            d for shingle in shingles for d in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= 75 * (
                len(shingles) + len(shingles_by_id[other_id]) - n_shared
            ):
                min_root, max_root = sorted([find(doc_id), find(other_id)])
                parent[max_root] = min_root
        shingles_by_id[doc_id] = shingles
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (n, len(shingles_by_id[n]), find(n), find(n) == n) for n in texts_by_id
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("n_slots", [1, 16, 300])
def test_early_stopping_does_not_change_signatures(n_slots):
    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (1, 0, 2, 7, 120)]
    for elements, signature in zip(sets, compute_signatures(sets, n_slots)):
        draws = [element_draws(elements, rank, n_slots) for rank in range(n_slots)]
        min_hashes = [2**63 - 1] * n_slots
        for element in range(len(elements)):
            slots = list(range(n_slots))
            for rank, (fraction, swap_index) in enumerate(draws):
                slots[rank], slots[swap_index[element]] = (
                    slots[swap_index[element]],
                    slots[rank],
                )
                min_hashes[slots[rank]] = min(
                    min_hashes[slots[rank]], (rank << 40) + fraction[element]
                )
        assert signature.tolist() == min_hashes


def test_signatures_are_unbiased_with_less_variance_than_independent_hashes():
    unions = np.random.default_rng(1).integers(0, 2**64, (1500, 40), np.uint64)
    left = compute_signatures(list(unions[:, :35]), 200)
    right = compute_signatures(list(unions[:, 5:]), 200)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.6 * 0.75 * 0.25 / 200


def test_query_matches_brute_force(spark, fleet):
    texts_by_id = dict(
        read_corpus(spark, fleet, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        near_duplicate_documents(spark, fleet)
    ) == brute_force_dedup(texts_by_id)


@pytest.mark.parametrize("block_weight, settings", [(256, {}), (8, STRESS_CONF)])
def test_edge_case_groups_match_brute_force(spark, block_weight, settings):
    rng = random.Random(7)
    original = prose(rng, 200)
    passage = prose(rng, 100)
    long_text = prose(rng, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B\n",
        "É b",
        "é b",
        "a b c",
        long_text,
    ]
    texts += [apply_random_edits(rng, long_text, 500), long_text[: len(long_text) // 2]]
    # Exact duplicates, near duplicates around the threshold, and texts that only share a passage.
    texts += [original] * 100 + [
        apply_random_edits(rng, original, rng.randrange(1, 12)) for _ in range(90)
    ]
    texts += [f"{passage} {prose(rng, rng.randrange(14, 60))}" for _ in range(60)]
    chain_words = prose(rng, 700).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 600, 12)]
    # Pairs exactly at the threshold, and just below it.
    for n_words in (34, 33) * 10:
        words = prose(rng, 44).split()
        texts += [" ".join(words), " ".join(words[:n_words])]

    ids = rng.sample(range(-(2**61), 2**61), len(texts))
    docs = documents(spark, texts, ids=ids)
    with session_settings(spark, settings):
        groups = collect_sorted_rows(
            find_near_duplicate_groups(
                docs, SimilarityConfig(block_weight=block_weight)
            )
        )
    assert groups == brute_force_dedup(dict(zip(ids, texts)))


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(18)
    template = prose(rng, 120)
    texts = [f"{template} {prose(rng, 30)}" for _ in range(900)]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:30]]
    # This page has no unique content, so it must be compared with all pages. It links two of them.
    texts.append(f"{texts[100]} {' '.join(texts[200].split()[-34:])}")
    row_counts = []

    def deal_tiles_spy(members, block_weight):
        tiles = deal_tiles(members, block_weight)
        row_counts.extend([members.count(), tiles.count()])
        return tiles

    monkeypatch.setattr(near_dedup, "deal_tiles", deal_tiles_spy)
    groups = collect_sorted_rows(
        find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(block_weight=2)
        )
    )
    assert groups == brute_force_dedup(dict(enumerate(texts))) and groups[200][2] == 100
    assert row_counts[1] < 2 * row_counts[0]


def test_handles_edge_case_rows(spark):
    text = prose(random.Random(8), 60)
    docs = documents(spark, [text] * 5 + [None, None], ids=[3, 3, 4, None, None, 5, 6])
    docs = with_colliding_columns(docs)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated["doc_id", "id"]) == [
        (n, "id") for n in (3, 5, 6, None, None)
    ]
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_tiles_cover_each_candidate_pair_once_with_linear_cost_for_large_groups(spark):
    members = [(1, n, 0 if n < 2000 else n // 2, 1) for n in range(2030)]
    members += [(2, n, 0, 1) for n in range(500)] + [(3, n, n % 2, 1) for n in range(3)]
    members_df = table(spark, members, "bucket long, id long, group long, weight long")
    tiles = deal_tiles(members_df, block_weight=20).toPandas()
    pair_counts = Counter()
    for (bucket, _), tile in tiles.groupby(["bucket", "tile"]):
        assert len(tile) < 70
        for pair_indices in np.argwhere(
            candidate_pair_mask(tile.side.to_numpy(), tile.group.to_numpy())
        ):
            pair_counts[bucket, *sorted(tile.id.to_numpy()[pair_indices])] += 1
    assert (
        set(pair_counts.values()) == {1}
        and len(pair_counts) == 2000 * 30 + 30 * 28 // 2 + 2
    )
    assert len(tiles) < 4 * len(members)


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    chain_edges = spark.range(400).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    star_edges = spark.range(1000, 1200).select(F.lit(5000), "id")
    labels = collect_sorted_rows(
        connected_components(chain_edges.union(star_edges), links_per_task=120)
    )
    assert labels == [(n, 0) for n in range(401)] + [
        (n, 1000) for n in [*range(1000, 1200), 5000]
    ]
