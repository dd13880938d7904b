import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odoflow.llm import packing
from odoflow.llm.corpus import read_corpus
from odoflow.llm.pack_plan import (
    integer_partitions,
    nonnegative_least_squares,
    plan_patterns,
)
from odoflow.llm.packing import (
    pack_documents,
    packed_pieces,
    assign_pieces_to_sequences,
)
from odoflow.llm.running import with_preceding
from odoflow.llm.tokenizing import Encoding, MemoizedTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"aZ  \n\n\t.,!'s1é×ж\xa0\x85\u2003\x1c中🚗\x00",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(Encoding().definition())


def encode_with_eos(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize(
    "name, special_as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_memoized_tokenizer_matches_reference_token_ids(name, special_as_text):
    definition = Encoding(os.path.join(os.environ["TOKENIZER_DIR"], name)).definition()
    memoized = MemoizedTokenizer(definition, special_as_text)
    reference = Tokenizer.from_str(definition)
    reference.encode_special_tokens = special_as_text

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=4
        )
    )
    def assert_same_token_ids(texts):
        ids, offsets = memoized.encode(pa.array(texts, pa.large_string()))
        actual = [[*ids[start:end], 1] for start, end in zip(offsets, offsets[1:])]
        assert actual == [encode_with_eos(reference, text) for text in texts]

    assert_same_token_ids()


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.uniform(size=(12, 60))
    target = rng.uniform(size=12)
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() == 0
        and neg_gradient.max() < 1e-8
        and np.abs(neg_gradient[solution > 0]).max() < 1e-8
    )
    assert sorted(integer_partitions(5, 3)) == [
        (1, 1, 3),
        (1, 2, 2),
        (1, 4),
        (2, 3),
        (5,),
    ]


@pytest.mark.parametrize(
    "window, typical, least_solved",
    [(2048, 900, 0.9), (2048, 3, 0), (1001, 300, 0), (7, 3, 0.5)],
)
def test_patterns_use_every_piece_once(window, typical, least_solved):
    sizes = np.random.default_rng(1).lognormal(np.log(typical), 0.8, 20_000).astype(int)
    histogram = np.bincount(sizes % window + 1, minlength=window + 1) * 10**6
    patterns = plan_patterns(histogram)
    used_counts = np.zeros_like(histogram)
    for lengths, repeats, _ in patterns:
        assert repeats > 0 and sum(lengths.elements()) <= window
        used_counts[list(lengths)] += np.array(list(lengths.values())) * repeats
    n_sequences = sum(pattern.repeats for pattern in patterns)
    assert np.array_equal(used_counts, histogram)
    assert histogram @ np.arange(window + 1) > 0.97 * window * n_sequences
    assert (
        sum(repeats for _, repeats, solved in patterns if solved)
        >= least_solved * n_sequences
    )


def test_query_packs_every_token_exactly_once(spark, fleet, tokenizer):
    pieces_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, fleet).collect():
        pieces_by_doc[piece.doc_id].append(piece)
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc in read_corpus(spark, fleet, "documents").collect():
        token_ids = np.array(encode_with_eos(tokenizer, doc.text), "<u4")
        start = 0
        for piece in sorted(pieces_by_doc[doc.doc_id]):
            assert (piece.start, piece.doc_tokens) == (start, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[start : start + piece.length]
            )
            start += piece.length
        assert start == len(token_ids)

    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    sequence_lengths = []
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.99 * 2048


def make_pieces_with_null_doc_id(df, ids_expr):
    return df.selectExpr(
        "BIGINT(NULL) AS doc_id",
        "0L AS start",
        "5L AS length",
        "5L AS doc_tokens",
        f"{ids_expr} AS ids",
    )


def test_assignment_of_pieces_with_same_doc_id_is_order_independent(spark):
    ascending = make_pieces_with_null_doc_id(spark.range(0, 300, 1, 2), "id")
    descending = make_pieces_with_null_doc_id(spark.range(299, -1, -1, 5), "id")
    assert collect_sorted_rows(
        assign_pieces_to_sequences(ascending, 16)
    ) == collect_sorted_rows(assign_pieces_to_sequences(descending, 16))


def test_duplicate_pieces_do_not_skew_slices(spark, monkeypatch):
    max_slice_sizes = []

    def with_preceding_spy(df, *args, **kwargs):
        sizes = df.groupBy("length", "slice").count()
        max_slice_sizes.append(sizes.agg(F.max("count")).first()[0])
        return with_preceding(df, *args, **kwargs)

    monkeypatch.setattr(packing, "with_preceding", with_preceding_spy)
    assigned = assign_pieces_to_sequences(
        make_pieces_with_null_doc_id(spark.range(9000), "IF(id % 3 = 0, 0, id)"), 16
    )
    assert len(set(collect_sorted_rows(assigned["sequence_id", "offset"]))) == 9000
    assert max(max_slice_sizes) < 200


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    rng = random.Random(11)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 30_000), *[prose(rng, 30)] * 50, *[""] * 200]
    ids = [None, *range(6), *[7] * 50, *range(100, 300)]
    docs = with_colliding_columns(documents(spark, texts, ids=ids))
    actual = Counter()
    for row in pack_documents(docs, 64, Encoding(id_bytes=2), pad_id=9).collect():
        *pieces, padding = np.split(
            np.frombuffer(row.ids, "<u2"), np.cumsum(row.lengths)
        )
        assert list(padding) == [9] * (
            0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        )
        for doc_id, start, piece in zip(row.doc_ids, row.starts, pieces, strict=True):
            actual.update(
                (doc_id, *token) for token in enumerate(piece.tolist(), start)
            )
    tokens = [enumerate(encode_with_eos(tokenizer, text)) for text in texts]
    assert actual == Counter(
        (n, *token) for n, doc_tokens in zip(ids, tokens) for token in doc_tokens
    )
    assert pack_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="do not fit"):
        pack_documents(docs, encoding=Encoding(id_bytes=1))
