"""Mix sources to target weights by sampling blocks of words, using only the DataFrame API.

Each source's documents are concatenated in random order and split into blocks. Every output shard
samples a block count for each source. A source's draws are numbered, mapped through a per-epoch
permutation of its block indexes, and joined to the blocks. Blocks are sampled without replacement
within an epoch, and no text is shuffled until the plan is complete.

All randomness comes from seeded hashes, so results are deterministic regardless of input
partitioning. A null text has zero words, and null is treated as an ordinary source. Rows are
deduplicated by id. Rows with a null id cannot be referenced and are excluded. A long text spans
multiple blocks. Other columns do not affect sampling, and input with no words gives an empty mix.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoflow.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    nest_row,
    deduplicate_by_id,
    read_corpus,
)
from odoflow.llm.running import random_salt, with_preceding
from odoflow.operators.lookup import lookup_join
from odoflow.operators.ranking import with_global_row_number
from odoflow.session import get_shuffle_partitions
from odoflow.sources.scratch import materialize

_SHUFFLE_ROUNDS = 24


def round_robin_weights(weights: Sequence[float]) -> Callable[[Column, Column], Column]:
    """Return a weight function that cycles through `weights` by source rank."""
    return lambda source, rank: F.get(
        F.lit(list(weights)), (rank % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weight` maps a source's name and rank (code point order, nulls last) to its weight. Sources
    with a null or non-positive weight are excluded. The mix targets `budget` times the corpus word
    count. Each source is capped at `max_epochs` epochs, and its excess is redistributed to the
    other sources by weight.
    """

    weight: Callable[[Column, Column], Column] = round_robin_weights((3, 1, 2))
    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    `documents` has `doc_id`, `size`, `source`, `source_size` and `target`. Each row of `spans` maps
    `length` words of a document, starting at word `start`, to `offset` in a `slot` of a `shard`.
    """

    documents: DataFrame
    spans: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan a mix of rows with `doc_id`, `source` and `text`.

    Each source's last sampled block is truncated to meet the source's target to the nearest word.
    """
    return _build_mix_plan(deduplicate_by_id(docs, "doc_id"), config)


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mix as documents with the input columns, one row per sampled occurrence.

    If an epoch samples only some blocks of a document, each contiguous run becomes a row with its
    original whitespace. `n_chars`, if present, is recomputed from the output text.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    epoch_spans = (
        _build_mix_plan(docs, config)
        .spans.groupBy("doc_id", "size", "epoch")
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.col("start") + F.col("length")).alias("ends"),
        )
    )
    # Merge adjacent spans into runs by dropping boundaries where one span ends and another starts.
    runs = F.zip_with(
        F.sort_array(F.array_except("starts", "ends")),
        F.sort_array(F.array_except("ends", "starts")),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    doc_runs = epoch_spans.groupBy("doc_id", "size").agg(
        F.flatten(F.collect_list(runs)).alias("runs")
    )

    def is_partial(run: Column) -> Column:
        return run["length"] < F.col("size")

    def extract_text(run: Column) -> Column:
        excerpt = F.array_join(F.slice("words", run["start"] + 1, run["length"]), "")
        return F.when(is_partial(run), excerpt).otherwise(F.col("row.text"))

    rows = nest_row(docs, doc_id=F.col("doc_id"))
    words = F.regexp_extract_all(
        "row.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    mixed = (
        lookup_join(rows, materialize(doc_runs, "taken"), "doc_id", hot_keys=())
        .withColumn("words", F.when(F.exists("runs", is_partial), words))
        .select("row", F.explode_outer(F.transform("runs", extract_text)).alias("text"))
    )
    overrides = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(
        *(overrides.get(c, F.col("row")[c]).alias(c) for c in docs.columns)
    )


def mix_blocks(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per block: `shard`, `slot`, `source`, `words` and originating `doc_ids`."""
    docs = deduplicate_by_id(docs, "doc_id")
    span = F.struct("shard", "slot", "offset", "start", "length")
    spans = (
        _build_mix_plan(docs, config)
        .spans.groupBy("doc_id")
        .agg(F.collect_list(span).alias("spans"))
    )

    def with_words(span: Column) -> Column:
        return span.withField(
            "words", F.slice("words", span["start"] + 1, span["length"])
        )

    texts = docs.select("doc_id", "source", "text")
    pieces = (
        lookup_join(texts, materialize(spans, "spans"), "doc_id", hot_keys=())
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .select("doc_id", "source", F.inline_outer(F.transform("spans", with_words)))
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "words")))
    return pieces.groupBy("shard", "slot", "source").agg(
        F.flatten(sorted_pieces["words"]).alias("words"),
        sorted_pieces["doc_id"].alias("doc_ids"),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of 0..size-1 determined by `key`.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012). It works for any
    size and needs neither a sort nor a lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _join_key(value: Column) -> Column:
    """Make a join key non-nullable, so the join does not evaluate it again for a null check."""
    return F.coalesce(value, F.lit(0))


def _explode_range_buckets(start: Column, length: Column, width: int) -> Column:
    """Explode a range into one row for each fixed-width bucket it overlaps."""
    return F.explode(F.sequence(_div(start, width), _div(start + length - 1, width)))


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> MixPlan:
    source = F.col("source").cast("string")
    doc_sizes = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        source.isNull().alias("unnamed"),
        F.coalesce(source, F.lit("")).alias("name"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = _compute_source_quotas(doc_sizes, config)
    documents = lookup_join(doc_sizes, sources, "name", "unnamed")

    draws = _assign_blocks_to_slots(
        _allocate_shard_counts(sources, config), sources, config
    )
    spans = _compute_block_spans(documents, config).join(draws, ["rank", "block"])
    spans = spans.withColumn(
        "length", F.least("length", F.col("words") - F.col("offset"))
    )
    source_name = F.when(~F.col("unnamed"), F.col("name")).alias("source")
    return MixPlan(
        documents.select("doc_id", "size", source_name, "source_size", "target"),
        spans.filter(F.col("length") > 0).select(
            "shard", "slot", "offset", "doc_id", "size", "epoch", "start", "length"
        ),
    )


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's target word count and the `quota` of blocks needed to reach it."""
    totals = doc_sizes.groupBy("unnamed", "name").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    weight = config.weight(F.when(~F.col("unnamed"), F.col("name")), F.col("rank"))
    ranked = with_global_row_number(totals, ["unnamed", "name"], "rank")
    sources = materialize(
        ranked.withColumn("weight", F.greatest(weight, F.lit(0.0))), "sources"
    )

    size = F.greatest("source_size", F.lit(1))
    block_words = config.block_words
    target_words = F.floor(F.col("target") + 0.5)
    n_blocks = _div(size + block_words - 1, block_words)
    quota = _div(target_words, size) * n_blocks + _div(
        target_words % size + block_words - 1, block_words
    )
    return sources.withColumn(
        "target", _source_target_words(sources, config)
    ).withColumns({"wanted": target_words, "n_blocks": n_blocks, "quota": quota})


def _source_target_words(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate the word budget by weighted water-filling, capping each source at `max_epochs`."""
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (config.budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return F.least(weight * words_per_weight, cap.cast("double"))
        words_per_weight = next_estimate


def _compute_block_spans(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one span per document and source block that it overlaps."""
    seed = F.lit(config.seed)
    block_words = config.block_words
    salted = documents.filter(F.col("size") > 0).select(
        "doc_id",
        "size",
        "rank",
        random_salt(F.col("n_docs"), seed, "doc_id").alias("slice"),
    )
    sort_keys = [F.xxhash64(seed, "doc_id"), "doc_id"]
    doc_offsets = with_preceding(salted, "rank", sort_keys, first=F.col("size"))

    doc_start = F.col("first")
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_start + F.col("size"), block_start + block_words)
    return doc_offsets.withColumn(
        "block", _explode_range_buckets(doc_start, F.col("size"), block_words)
    ).withColumns(
        {
            "offset": start - block_start,
            "start": start - doc_start,
            "length": end - start,
        }
    )


def _allocate_shard_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the number of blocks that each shard takes from each source.

    The counts are multinomial, conditioned on the source quotas: each source gets a range of
    `quota` indexes (tickets), and each slot samples one without replacement. Unconditioned
    sampling would deviate widely from small targets and could exceed `max_epochs`.
    """
    active_sources = sources.filter(F.col("quota") > 0)
    n_sources, n_slots = active_sources.agg(
        F.count("*"), F.coalesce(F.sum("quota"), F.lit(0))
    ).first()
    salted = active_sources.select(
        "rank", "quota", random_salt(F.lit(n_sources), "rank").alias("slice")
    )
    active_sources = with_preceding(
        salted.withColumn("all", F.lit(0)), "all", ["rank"], low=F.col("quota")
    )

    # Bucket the tickets, about one bucket per source, to turn the range join into an equi-join.
    bucket_width = n_slots // max(n_sources, 1) + 1
    low = F.col("low")
    quota = F.col("quota")
    ticket = F.col("ticket")
    ranges = active_sources.select(
        "rank",
        "low",
        "quota",
        _explode_range_buckets(low, quota, bucket_width).alias("range"),
    )
    slots = sources.sparkSession.range(n_slots).select(
        _div("id", config.shard_blocks).alias("shard"),
        permute_index(F.col("id"), F.lit(n_slots), F.lit(config.seed)).alias("ticket"),
    )
    slots = slots.withColumn("range", _join_key(_div(ticket, bucket_width)))
    candidates = lookup_join(
        slots, materialize(ranges, "tickets"), "range", hot_keys=()
    )
    counts = (
        candidates.filter(ticket.between(low, low + quota - 1))
        .groupBy("shard", "rank")
        .count()
    )

    shard_size = F.least(
        F.lit(config.shard_blocks), n_slots - F.col("shard") * config.shard_blocks
    )
    shards_per_slice = math.isqrt(n_slots // config.shard_blocks) + 1
    return materialize(counts, "shard_counts").withColumns(
        {"shard_size": shard_size, "slice": _div("shard", shards_per_slice)}
    )


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign a block to each shard slot, with the maximum number of words to take from it."""
    count = F.col("count")
    seed = F.lit(config.seed)
    block_words = config.block_words
    shard_window = Window.partitionBy("shard").orderBy("rank")
    counts = with_preceding(counts, "rank", ["shard"], first_draw=count)
    # A few count rows explode into many slots, so stop AQE from coalescing them into one task.
    counts = counts.repartition(get_shuffle_partitions(counts.sparkSession), "shard")
    counts = counts.withColumn("first_slot", F.sum(count).over(shard_window) - count)
    draws = lookup_join(counts, sources, "rank", hot_keys=()).withColumn(
        "nth", F.explode(F.sequence(F.lit(0), count - 1))
    )

    draw_number = F.col("first_draw") + F.col("nth")
    epoch = _div(draw_number, F.col("n_blocks"))
    index = draw_number % F.col("n_blocks")
    # Keep a partial final block last in each epoch, so that draw numbers map to word counts.
    n_full_blocks = _div("source_size", block_words)
    permuted_index = permute_index(
        index, n_full_blocks, F.xxhash64(seed, "name", epoch)
    )
    slot = F.col("first_slot") + F.col("nth")
    return draws.select(
        "shard",
        permute_index(slot, F.col("shard_size"), F.xxhash64(seed, "shard")).alias(
            "slot"
        ),
        "rank",
        epoch.alias("epoch"),
        _join_key(F.when(index < n_full_blocks, permuted_index).otherwise(index)).alias(
            "block"
        ),
        (F.col("wanted") - epoch * F.col("source_size") - index * block_words).alias(
            "words"
        ),
    )


def mixture_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the default config."""
    plan = plan_mix(read_corpus(spark, data_dir, "documents"))
    sampled_counts = plan.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    shares = plan.documents.join(sampled_counts, "doc_id", "left").fillna(0, ["taken"])
    return shares.select("doc_id", "size", "source_size", "target", "taken", "source")
