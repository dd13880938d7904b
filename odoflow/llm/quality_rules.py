"""Rule-based quality filtering, with failures stored as a bitmask.

Texts are scanned once. The metrics table stores each document's metrics and one bit per rule, so
policy changes and rule ablations can be evaluated without rescanning the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.llm.corpus import read_corpus
from odoflow.llm.text_measures import measure_text
from odoflow.sources.scratch import new_table_path


def _exceeds_percent(
    percent: int, numerator: str, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]


# Failure condition for each rule. Stored metrics tables rely on a rule's position here being its
# bit index: append new rules at the end, and add a new rule instead of changing a threshold.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda metrics: metrics["n_words"] < 50,
    "repeated_phrases": _exceeds_percent(50, "n_repeat_words", "n_words"),
    "many_symbols": _exceeds_percent(10, "n_symbols", "n_words"),
    "repeated_lines": _exceeds_percent(50, "n_dup_lines", "n_lines"),
    "short_words": lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"],
    "long_words": lambda metrics: metrics["word_chars"] > 12 * metrics["n_words"],
    "few_letters": lambda metrics: 100 * metrics["n_letter_words"]
    < 70 * metrics["n_words"],
    "shouting": _exceeds_percent(50, "n_capital_words", "n_words"),
    "stuffed_word": _exceeds_percent(30, "top_word_count", "n_words"),
    "stutter": _exceeds_percent(25, "n_stutter_words", "n_words"),
    "broken_encoding": _exceeds_percent(1, "n_broken_chars", "word_chars"),
    "bullet_list": _exceeds_percent(90, "n_bullet_lines", "n_lines"),
    "teasers": _exceeds_percent(30, "n_ellipsis_lines", "n_lines"),
    "many_digits": _exceeds_percent(20, "n_digits", "word_chars"),
    "few_sentences": lambda metrics: 100 * metrics["n_closed_lines"]
    < 12 * metrics["n_lines"],
}


def rule_mask(*names: str) -> int:
    """Return the bitmask for the named rules."""
    unknown = set(names) - set(RULES)
    if unknown:
        raise ValueError(f"unknown quality rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in names)


@dataclass(frozen=True)
class FilterPolicy:
    """Rejects a document that fails any `fatal` rule or more than `tolerated` `minor` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        n_minor = F.bit_count(failed_bits.bitwiseAND(self.minor))
        return (failed_bits.bitwiseAND(self.fatal) == 0) & (n_minor <= self.tolerated)


BASE_POLICY = FilterPolicy(1, fatal=rule_mask("too_short", "repeated_phrases"))
_LAYOUT_RULES = rule_mask("bullet_list", "teasers", "many_digits", "few_sentences")
CURRENT_POLICY = FilterPolicy(
    2,
    fatal=BASE_POLICY.fatal
    | rule_mask(
        "many_symbols", "repeated_lines", "short_words", "long_words", "few_letters"
    )
    | rule_mask("shouting", "stuffed_word", "stutter", "broken_encoding"),
    minor=_LAYOUT_RULES,
    tolerated=1,
)


def failure_bits(metrics: Column) -> Column:
    """Return the bitmask of failed rules for a struct of text metrics."""
    bits = (
        F.shiftleft(predicate(metrics).cast("long"), bit)
        for bit, predicate in enumerate(RULES.values())
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def write_quality_metrics(
    docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write `doc_id`, the text metrics and `failed_bits` to a new path, and read them back.

    Every input row produces an output row, including duplicates and rows with a null id. Null or
    empty texts have no words and fail `too_short`. Texts are never truncated. Other columns are
    ignored, and an empty input produces an empty table. No shuffle is required.
    """
    measured_docs = docs.select(
        F.col(id_column).alias("doc_id"),
        measure_text(F.col(text_column)).alias("measured"),
    )
    failed_bits = failure_bits(F.col("measured")).alias("failed_bits")
    metrics_df = measured_docs.select("doc_id", "measured.*", failed_bits)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag, its version and the failed rule names to the metrics table."""
    failed_bits = F.col("failed_bits")
    failed_rules = (
        F.when(failed_bits.bitwiseAND(rule_mask(name)) != 0, name) for name in RULES
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(failed_bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def ablate_rules(
    metrics_df: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failures and the documents and words recovered by disabling it.

    `implied_bits` marks the other rules that always fail when this one does, which reveals
    redundant rules. An empty input returns no rows.
    """
    rules = [
        F.struct(
            F.lit(name).alias("rule"), F.lit(rule_mask(name)).cast("long").alias("bit")
        )
        for name in RULES
    ]
    failed_bits = F.col("failed_bits")
    rule_bit = F.col("bit")
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0
    is_recovered = ~policy.keeps(failed_bits) & policy.keeps(
        failed_bits.bitwiseAND(F.bitwise_not(rule_bit))
    )
    return (
        _aggregate_by_failure_bits(metrics_df)
        .select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_recovered, F.col("n_docs")).otherwise(0)).alias(
                "n_recovered"
            ),
            F.sum(F.when(is_recovered, F.col("n_words")).otherwise(0)).alias(
                "words_recovered"
            ),
            F.bit_and(F.when(fails_rule, failed_bits.bitwiseXOR(rule_bit))).alias(
                "implied_bits"
            ),
        )
    )


def compare_policies(
    metrics_df: DataFrame, old: FilterPolicy, new: FilterPolicy
) -> DataFrame:
    """Count documents and words for each combination of two policies' keep/reject decisions."""
    failed_bits = F.col("failed_bits")
    return (
        _aggregate_by_failure_bits(metrics_df)
        .groupBy(
            old.keeps(failed_bits).alias("kept_before"),
            new.keeps(failed_bits).alias("kept_after"),
        )
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def drop_rejected_documents(
    docs: DataFrame, policy: FilterPolicy = CURRENT_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return the rows that the policy accepts, unchanged. No join is required."""
    return docs.filter(policy.keeps(failure_bits(measure_text(F.col(text_column)))))


def _aggregate_by_failure_bits(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and its results under the base and current policies."""
    docs = read_corpus(spark, data_dir, "documents")
    metrics_df = write_quality_metrics(docs, new_table_path(spark, "ledger"))
    return apply_policy(
        metrics_df.withColumn("base_failed", ~BASE_POLICY.keeps(F.col("failed_bits")))
    )
