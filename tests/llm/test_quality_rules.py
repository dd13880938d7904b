import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from odoflow.llm.corpus import read_corpus
from odoflow.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    FilterPolicy,
    ablate_rules,
    apply_policy,
    compare_policies,
    drop_rejected_documents,
    quality_rule_verdicts,
    rule_mask,
    write_quality_metrics,
)
from odoflow.llm.text_measures import byte_counts, compute_measures
from odoflow.llm.words import iter_text_chunks, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.text("ab  \n\r\x0b\x1c\xa0é🚗#", max_size=40), max_size=6)
)
def test_counts_match_reference_implementation(texts):
    actual = []
    for chunk in iter_text_chunks(pa.array(texts, pa.string()), chunk_bytes=1000):
        counts = compute_measures(chunk, split_words(chunk), byte_counts(chunk))
        actual += zip(*(counts[name] for name in BASE_METRICS))
    assert actual == [base_counts(text) for text in texts]


def test_query_computes_full_text_metrics_and_keeps_high_quality_documents(
    spark, fleet
):
    verdicts = {
        row.doc_id: row for row in quality_rule_verdicts(spark, fleet).collect()
    }
    docs = read_corpus(spark, fleet, "documents").collect()
    assert len(verdicts) == len(docs)
    for doc in docs:
        row, counts = verdicts[doc.doc_id], base_counts(doc.text)
        assert tuple(row[name] for name in BASE_METRICS) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    for label in read_corpus(spark, fleet, "labels").collect():
        row = verdicts[label.doc_id]
        assert row.kept == (label.quality == 1 and not row.base_failed)


@pytest.fixture(scope="module")
def cases():
    """Return synthetic corrupted texts, keyed by the rule each one must fail."""
    words = prose(random.Random(1), 120).split()
    lines = [" ".join(words[i : i + 6]).rstrip(".") for i in range(0, 120, 6)]
    return {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "many_symbols": " | ".join(words),
        "repeated_lines": " ".join(words) + "\nAgain." * 5,
        "short_words": " ".join(chr(0x4E00 + n) for n in range(60)),
        "long_words": " ".join(word * 4 for word in words),
        "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "stuffed_word": " buy ".join(words),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "broken_encoding": " ".join(words).replace("a", "�"),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "teasers": "...\n".join(lines),
        "many_digits": " ".join(f"{n:03}{word}" for n, word in enumerate(words)),
        "few_sentences": "\n".join(lines),
    }


def test_policies_and_ablations_use_only_stored_metrics(spark, tmp_path, cases):
    metrics = write_quality_metrics(
        documents(spark, list(cases.values())), str(tmp_path / "ledger")
    )
    rows = dict(zip(cases, apply_policy(metrics).orderBy("doc_id").collect()))
    assert list(cases) == list(RULES)
    assert all(rule in row.failed_rules.split(",") for rule, row in rows.items())
    minor_rules = {"teasers", "many_digits", "few_sentences"}
    assert {rule for rule, row in rows.items() if row.kept} == minor_rules

    for ablation in ablate_rules(metrics).collect():
        other_rules_mask = ~rule_mask(ablation.rule)
        ablated_policy = FilterPolicy(
            3,
            CURRENT_POLICY.fatal & other_rules_mask,
            CURRENT_POLICY.minor & other_rules_mask,
            1,
        )
        assert (
            ablation.n_recovered
            == apply_policy(metrics, ablated_policy).filter("kept").count() - 3
        )
        assert ablation.n_failed == sum(
            bool(row.failed_bits & ~other_rules_mask) for row in rows.values()
        )
    changes = collect_sorted_rows(
        compare_policies(metrics, BASE_POLICY, CURRENT_POLICY).drop("n_words")
    )
    assert changes == [(False, False, 2), (True, False, 10), (True, True, 3)]
    with pytest.raises(ValueError, match="misspelt"):
        rule_mask("misspelt")


def test_handles_edge_case_rows(spark, tmp_path):
    good_text = prose(random.Random(2), 50)
    long_text = prose(random.Random(3), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        good_text,
        good_text,
        good_text,
        long_text,
        long_text + " #" * 30_000,
    ]
    docs = with_colliding_columns(
        documents(spark, texts, ids=[*range(6), 7, 7, None, 8, 9])
    )
    metrics = write_quality_metrics(docs, str(tmp_path / "ledger"))
    assert sorted(map(tuple, metrics.select(*BASE_METRICS).collect())) == sorted(
        map(base_counts, texts)
    )

    filtered = drop_rejected_documents(docs)
    assert filtered.schema == docs.schema
    assert collect_sorted_rows(filtered.select("doc_id", "kept")) == [
        (n, "kept") for n in (7, 7, 8, None)
    ]
    assert get_executed_plan(filtered).count(
        "in_chunks("
    ) == 1 and "Exchange" not in get_executed_plan(filtered)
    empty_metrics = write_quality_metrics(documents(spark, []), str(tmp_path / "empty"))
    assert (
        apply_policy(empty_metrics).collect()
        == ablate_rules(empty_metrics).collect()
        == []
    )
