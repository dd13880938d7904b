"""Synthetic text and DataFrame helpers for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from odoflow.sources.scratch import materialize
from tests.support import NO_BROADCAST_CONF, get_executed_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Disable broadcast joins and force many small Arrow batches.
STRESS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id row _salt size rank slice start length offset words count digest bucket group weight"
    " score kept host path first content place"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "a\x00b \x1c \x85 \xa0 \u2003 🚗",
    "\n\nx\n\nx\n \n",
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    syllables = "ka lo mi ne su ta ri po ve da an el is or um é".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "".join(s + rng.choice("  \n") for s in sentences).rstrip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate deliberately low-quality text with symbol noise, all caps or repetition."""
    words = prose(rng, n_words).split()
    return " ".join(
        rng.choice(
            [
                [word + "###" for word in words],
                [word.upper() + "!!" for word in words],
                words[:5] * (n_words // 5),
                [word for word in words[: n_words // 2] for _ in range(2)],
            ]
        )
    )


def documents(spark, texts, sources=("web",), ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (
            doc_id,
            text,
            None,
            sources[i % len(sources)],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def table(spark, rows, schema):
    """Create a DataFrame materialized on the JVM side in a few partitions for fast repeated reads."""
    return materialize(spark.createDataFrame(rows, schema).coalesce(3), "rows")


def with_colliding_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def assert_no_python_udfs(monkeypatch, build_query):
    """Assert that neither the query nor its intermediate writes run Python, and return its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    result = build_query()
    for plan in [*plans, get_executed_plan(result)]:
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
        )
    return result
