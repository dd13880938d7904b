import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from odoflow.llm.corpus import read_corpus
from odoflow.llm.tokenizing import Encoding
from odoflow.llm.words import SMALL_ARROW_BATCH_CONF
from odoflow.session import session_settings
from odoflow.sources.scratch import materialize, get_shared_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_colliding_columns,
)
from tests.llm.test_near_dedup import brute_force_dedup


def test_each_stage_produces_expected_output(spark, fleet):
    results = [read_corpus(spark, fleet, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], fleet), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, classified, deduplicated, mixed, packed = (
        result.collect() for result in results
    )

    assert set(raw) > set(filtered) >= set(classified) > set(deduplicated)
    quality = dict(read_corpus(spark, fleet, "labels")["doc_id", "quality"].collect())
    high_quality_docs = {
        doc for doc in raw if quality.get(doc.doc_id) and len(doc.text.split()) >= 50
    }
    assert {doc for doc in classified if doc.doc_id in quality} == high_quality_docs
    groups = brute_force_dedup({doc.doc_id: doc.text for doc in classified})
    assert sorted(doc.doc_id for doc in deduplicated) == [
        row[0] for row in groups if row[3]
    ]

    words_before, words_after = (
        sum(len(doc.text.split()) for doc in docs) for docs in (deduplicated, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before)
        <= len({doc.source for doc in deduplicated}) / 2
    )

    tokenizer = Tokenizer.from_str(Encoding().definition())
    encodings = tokenizer.encode_batch(
        [doc.text for doc in mixed], add_special_tokens=False
    )
    token_ids = np.concatenate(
        [np.frombuffer(row.ids, "<u2")[: row.n_tokens] for row in packed]
    )
    assert Counter(token_ids.tolist()) == Counter(
        n for encoding in encodings for n in [*encoding.ids, 1]
    )
    assert len(token_ids) > 0.99 * 2048 * len(packed)


def test_classifier_drops_low_quality_documents(spark, fleet):
    docs, labels = (read_corpus(spark, fleet, name) for name in ("documents", "labels"))
    filtered_df = labels.join(
        corpus_pipeline.apply_quality_classifier(spark, docs, fleet), "doc_id"
    )
    before, after = (
        Counter(row.quality for row in df.collect()) for df in (labels, filtered_df)
    )
    assert after[0] < 0.05 * before[0] and after[1] > 0.99 * before[1]


def run_pipeline(spark, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = table(spark, [(None, None)], "doc_id long, quality int")
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_handles_edge_case_rows(spark, tmp_path):
    text = prose(random.Random(16), 80)
    long_text = prose(random.Random(17), 40_000)
    texts = [*EDGE_CASE_TEXTS, text, text, text, long_text, text]
    ids = [*range(6), 7, 7, 8, 9, None]
    docs = with_colliding_columns(documents(spark, texts, (None,), ids))
    sequences = run_pipeline(spark, tmp_path, docs)
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {7, 9}


def test_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, documents(spark, [])) == []


def test_run_cleans_up_intermediate_outputs_and_restores_conf(
    spark, fleet, monkeypatch
):
    scratch_dir = get_shared_folder(spark)
    snapshots = []
    preexisting = set(os.listdir(scratch_dir))

    def list_materialized_stages():
        return [
            name.split("-")[1] for name in set(os.listdir(scratch_dir)) - preexisting
        ]

    def spy_stage(spark, docs, sf_dir):
        snapshots.append(list_materialized_stages())
        return corpus_pipeline.apply_quality_rules(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, spy_stage) for name in "abc"]
    )
    with session_settings(spark, dict.fromkeys(SMALL_ARROW_BATCH_CONF, "32m")):
        assert corpus_pipeline.run(spark, fleet).count()
        assert {spark.conf.get(name) for name in SMALL_ARROW_BATCH_CONF} == {"32m"}
    assert [*snapshots, list_materialized_stages()] == [[], ["a"], ["b"], ["c"]]
