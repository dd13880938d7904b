"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages except the last preserve their input
columns. Nulls, duplicates and empty tables are handled as documented by each operator: null and
empty texts are dropped in the first stage, and duplicate rows in the third.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from odoflow.llm.corpus import read_corpus
from odoflow.llm.mixing import mix_documents
from odoflow.llm.near_dedup import drop_near_duplicates
from odoflow.llm.packing import pack_documents
from odoflow.llm.quality_classifier import drop_low_quality, train_on_labels
from odoflow.llm.quality_rules import drop_rejected_documents
from odoflow.llm.tokenizing import Encoding
from odoflow.llm.words import SMALL_ARROW_BATCH_CONF
from odoflow.session import session_settings
from odoflow.sources.scratch import materialize_and_clean_up


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the Arrow batch size. Not restored, because stage results are evaluated lazily."""
    for name, value in SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(name, value)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the current quality policy, including null and empty texts."""
    _set_arrow_batch_limit(spark)
    return drop_rejected_documents(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality; keep all if none is labeled as trusted."""
    _set_arrow_batch_limit(spark)
    return drop_low_quality(
        docs, train_on_labels(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to the lowest id per cluster. Rows with no words or a null id are all kept."""
    _set_arrow_batch_limit(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so each source, including null, meets its target."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 16-bit token ids. A null text yields only the EOS token."""
    return pack_documents(docs, encoding=Encoding(id_bytes=2))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage.

    A stage's input is cleaned up once its output is written, so at most two results exist at a
    time. The session configuration is restored afterwards.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus(spark, sf_dir, "documents")
        *upstream, (name, stage) = stages
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(upstream), sf_dir), name
        )

    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of the documents and labels tables")
    parser.add_argument("output", help="new folder for the packed sequences")
    arguments = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, arguments.corpus).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
