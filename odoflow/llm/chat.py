"""Convert chat logs to training texts, dropping conversations that are prefixes of longer ones.

Many clients log the full history after every exchange. Training on all of those snapshots would
overweight the early turns. This module uses only native DataFrame operations.

A log has the columns `conv_id`, `turn`, `role` and `text`; others are ignored. Turns are ordered
by `turn`, nulls first, with ties broken by content hash. Only their relative order matters, not
the turn numbers. Duplicate rows count once, a null role becomes `unknown`, and a null text becomes
an empty string. Rows with a null `conv_id` are dropped. Text is never truncated, and an empty log
produces no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoflow.llm.corpus import read_corpus
from odoflow.llm.running import with_preceding
from odoflow.operators.lookup import lookup_join
from odoflow.operators.ranking import with_global_row_number
from odoflow.sources.scratch import materialize

TURNS_PER_PART = 4096

_HASH_COLUMNS = ("lane_a", "lane_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `start`, role, `after_role`, text, `end`, `after_turn`. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape start and end markers in the text with a space to prevent turn injection."""
        for marker in filter(None, (self.start, self.end)):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def deduplicate_conversations(
    chat_log: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return `conv_id`, `n_turns` and `n_copies`, excluding prefixes of longer conversations.

    Among identical conversations, the lowest id is kept. Each turn adds a hash of its position and
    content to a 128-bit rolling hash, so a conversation's final hash equals a prefix hash of every
    conversation that extends it. Only hashes are shuffled, and common prefixes are combined
    map-side before the shuffle.
    """
    return _drop_duplicates_and_prefixes(
        _assign_turn_positions(chat_log, turns_per_part)
    )


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the deduplicated conversations as `text`, with the `loss_spans` to train on.

    Each span is a range [`start`, `end`) of zero-based code point offsets covering one reply and
    its end marker. Each conversation produces one row unless it exceeds `turns_per_part` turns, in
    which case it is split into rows numbered by `part`, so that an oversized conversation never
    has to fit in a single task.
    """
    positions = _assign_turn_positions(chat_log, turns_per_part)
    deduplicated = materialize(_drop_duplicates_and_prefixes(positions), "maximal")
    turns = _with_slices(
        lookup_join(_hash_turns(chat_log), deduplicated, "conv_id"), positions
    )
    part_keys = ["conv_id", "slice", "n_turns", "n_copies"]
    # collect_set deduplicates before the shuffle, and later steps reuse its partitioning.
    turn = F.struct("turn", "content", "role", "text")
    parts = turns.groupBy(*part_keys).agg(F.collect_set(turn).alias("turns"))

    header = F.concat(
        F.lit(template.start),
        template.defused(F.col("role")),
        F.lit(template.after_role),
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.end))
    rendered = F.concat(header, body, F.lit(template.after_turn))
    running_window = Window.partitionBy(*part_keys).orderBy("turn", "content")
    end_offset = F.sum(F.length("rendered")).over(running_window) - len(
        template.after_turn
    )
    turns_with_offsets = (
        parts.select(*part_keys, F.inline("turns"))
        .withColumns({"rendered": rendered, "length": F.length(body)})
        .withColumn("end", end_offset)
    )
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "end")
    loss_span = F.when(F.col("role") == template.trained_role, span)
    rendered_parts = turns_with_offsets.groupBy(*part_keys).agg(
        F.sort_array(F.collect_list(F.struct("end", "rendered"))).alias("turns"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )
    return rendered_parts.select(
        "conv_id",
        F.col("slice").alias("part"),
        "n_turns",
        "n_copies",
        F.array_join("turns.rendered", "").alias("text"),
        "loss_spans",
    )


def _assign_turn_positions(chat_log: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn its position in the conversation (`place`) and its part index (`slice`).

    Each part holds up to `turns_per_part` turns. Turn numbers may be sparse or all identical, so
    positions come from a range-partitioned sort of the whole log.
    """
    sort_cols = ["conv_id", "turn", "content"]
    turns = materialize(_hash_turns(chat_log).select(*sort_cols).distinct(), "turns")
    numbered = with_global_row_number(turns, sort_cols, "number")
    starts = materialize(
        numbered.groupBy("conv_id").agg(F.min("number").alias("start")), "starts"
    )
    position = F.col("number") - F.col("start")
    positions = lookup_join(numbered, starts, "conv_id").select(
        *sort_cols,
        position.alias("place"),
        F.floor(position / turns_per_part).alias("slice"),
    )
    return materialize(positions, "places")


def _drop_duplicates_and_prefixes(positions: DataFrame) -> DataFrame:
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "place", "content").cast("decimal(19)")
        for name in _HASH_COLUMNS
    }
    hashed = positions.withColumns(turn_hashes).drop("turn", "content")

    prefix_cols = {f"{name}_before": F.col(name) for name in _HASH_COLUMNS}
    prefix_sums = with_preceding(hashed, "conv_id", ["place"], **prefix_cols).select(
        *prefix_cols
    )
    conversation_hashes = hashed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        *(F.sum(name).alias(name) for name in _HASH_COLUMNS),
    )
    deduplicated = conversation_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("n_turns").alias("n_turns"),
        F.count("*").alias("n_copies"),
    )
    prefix_hashes = prefix_sums.toDF(*_HASH_COLUMNS).distinct()
    return deduplicated.join(prefix_hashes, list(_HASH_COLUMNS), "left_anti").drop(
        *_HASH_COLUMNS
    )


def _with_slices(turns: DataFrame, positions: DataFrame) -> DataFrame:
    """Add `slice` to each turn. Only turns past the first slice are looked up (usually none)."""
    # Join on a struct for null safety: a null turn number would not match as a plain join key.
    join_key = F.struct("conv_id", "turn", "content")
    lookup = materialize(
        positions.filter("slice > 0").select(join_key.alias("key"), "slice"),
        "later_turns",
    )
    return lookup_join(
        turns.withColumn("key", join_key), lookup, "key", how="left"
    ).fillna(0, ["slice"])


def _hash_turns(chat_log: DataFrame) -> DataFrame:
    turns = chat_log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    content = F.concat_ws(":", F.length("role"), "role", "text")
    return turns.withColumn("content", F.unhex(F.md5(content)))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations as ChatML, dropping duplicates and prefixes."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))
