"""Detect near duplicates with SuperMinHash, LSH banding, exact Jaccard checks and union-find.

1. Sketch every text in one pass, keeping one representative per distinct shingle set.
2. Hash each signature band to a bucket. Only texts that share a bucket become candidates.
3. Verify each candidate against one bucket leader. This merges near-duplicate groups of any size
   in linear time.
4. Compare the remaining unmerged texts in each bucket in tiles: screen by signature, then verify
   the pairs that pass on their full shingle sets. Bucket size is not capped.

Pages that share a template can form a hot bucket without being duplicates. Two texts that both have
enough unique shingles cannot reach the threshold, so such pairs are skipped in hot buckets.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.llm.corpus import nest_row, deduplicate_by_id, read_corpus
from odoflow.llm.superminhash import compute_shingle_sets, compute_signatures
from odoflow.llm.tiles import (
    LEFT,
    RIGHT,
    deal_tiles,
    map_tiles,
    candidate_pair_mask,
    filter_multi_group_buckets,
    join_tile_contents,
)
from odoflow.llm.union_find import connected_components, union_sets
from odoflow.llm.words import from_binary, map_text_chunks, to_binary
from odoflow.operators.lookup import lookup_join
from odoflow.sources.scratch import materialize_and_clean_up, materialize

# A signature keeps the low 16 bits of each slot.
_SLOT_TYPE, _SLOT_BYTES = "<u2", 2
# A text's weight in a block is 1, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT = 4096
_SCREEN_DEVIATIONS = 5
# Above this many blocks, counting a bucket's shingles is cheaper than tiling the whole bucket.
_HOT_BUCKET_BLOCKS = 16
# Sentinel tile group for texts with too many unique shingles to match each other.
_DISSIMILAR_GROUP = 2**63 - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their `shingle_words`-word shingle sets have Jaccard similarity >= `percent`.

    With the defaults, the LSH false negative rate is 1 in 50,000 for a pair exactly at the
    threshold and 1 in 8 million at 80 percent similarity. `block_weight` only affects task size.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_slots: int = 5
    block_weight: int = 256

    @property
    def n_slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching slots for a pair to plausibly reach the threshold."""
        threshold = self.percent / 100
        stddev = math.sqrt(self.n_slots * threshold * (1 - threshold))
        return self.n_slots * threshold - _SCREEN_DEVIATIONS * stddev


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (min id in group) and `kept`.

    Ids must be integers. Null and wordless texts have no shingles and match nothing. Rows are
    deduplicated by id. Rows with a null id match nothing and are kept. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    return materialize_and_clean_up(
        lambda: _assign_duplicate_groups(deduplicate_by_id(docs, "id"), similarity),
        "groups",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the lowest-id row of each group, unchanged; see `find_near_duplicate_groups`."""
    rows = nest_row(
        deduplicate_by_id(docs, id_column), id=F.col(id_column).cast("long")
    )
    texts = rows.select("id", F.col("row")[text_column].alias("text"))
    duplicate_ids = materialize_and_clean_up(
        lambda: _assign_duplicate_groups(texts, similarity)
        .filter("NOT kept")
        .select("doc_id")
        .toDF("id"),
        "dropped",
    )
    return lookup_join(rows, duplicate_ids, "id", how="left_anti").select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketch_schema = "n_shingles long, digest binary, signature binary"
    sketch = map_text_chunks(
        partial(_compute_sketches, similarity), sketch_schema, F.col("text")
    )
    sketches = docs.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    sketches = materialize(sketches, "sketches")

    is_matchable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    by_digest = sketches.filter(is_matchable).groupBy("digest")
    duplicate_digests = by_digest.agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    sketches = lookup_join(
        sketches,
        materialize(duplicate_digests.drop("n"), "copies"),
        "digest",
        how="left",
    )
    sketches = sketches.withColumn(
        "first", F.coalesce(F.when(is_matchable, F.col("first")), "id")
    )

    representatives = sketches.filter(is_matchable & (F.col("id") == F.col("first")))
    labels = _find_linked_components(docs, representatives, similarity).toDF(
        "first", "component"
    )
    component = F.coalesce("component", "first")
    return lookup_join(sketches, labels, "first", how="left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _find_linked_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    band_bytes = similarity.band_slots * _SLOT_BYTES
    bands = sketches.withColumn(
        "band", F.explode(F.lit(list(range(similarity.bands))))
    ).select(
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ),
        "band",
        "id",
        1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_WEIGHT),
    )
    bands = bands.toDF("bucket", "band", "id", "weight").withColumn(
        "group", F.col("id")
    )
    members = filter_multi_group_buckets(bands)
    candidate_ids = materialize(members.select("id").distinct(), "suspects")
    texts = materialize(
        lookup_join(docs, candidate_ids, "id", how="left_semi", hot_keys=()), "texts"
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        with_texts = join_tile_contents(tiles, texts)
        edges = map_tiles(
            with_texts, partial(_verify_candidates, similarity), "a long, b long"
        )
        return materialize(edges, "links")

    leader_edges = verify_tiles(_build_leader_tiles(members, similarity.block_weight))
    members = lookup_join(
        members, connected_components(leader_edges), "id", how="left", hot_keys=()
    )
    component = F.coalesce("component", "id").alias("component")
    members = members.select("bucket", "band", "id", "weight", component)
    members = _with_tile_groups(members, texts, similarity)
    tiles = deal_tiles(members, similarity.block_weight).drop("weight")
    with_signatures = join_tile_contents(
        tiles, sketches.select("id", "n_shingles", "signature")
    )
    screened = map_tiles(
        with_signatures,
        partial(_screen_candidates, similarity, tiles.columns),
        tiles.schema.toDDL(),
    )
    return connected_components(leader_edges.union(verify_tiles(screened)))


def _build_leader_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles pairing each text with the leader it shares most bands with (at least two)."""
    band_counts = (
        members.filter(F.col("id") != F.col("leader"))
        .groupBy("id", "weight", "leader")
        .count()
    )
    best_leader = F.min_by("leader", F.struct(-F.col("count"), "leader")).alias(
        "bucket"
    )
    followers = (
        band_counts.filter(F.col("count") > 1).groupBy("id", "weight").agg(best_leader)
    )
    followers = materialize(followers, "followers")
    n_tiles = F.ceil(F.sum("weight") / block_weight).alias("n_tiles")
    leaders = materialize(followers.groupBy("bucket").agg(n_tiles), "leaders")

    tile = F.pmod(F.xxhash64("id"), "n_tiles").alias("tile")
    right = lookup_join(followers, leaders, "bucket").select("bucket", tile, "id")
    left = right.drop("id").distinct().withColumn("id", F.col("bucket"))
    tiles = left.withColumn("side", F.lit(LEFT)).union(
        right.withColumn("side", F.lit(RIGHT))
    )
    return tiles.withColumns({"group": F.col("id"), "component": F.col("id")})


def _with_tile_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `group`, either the component or `_DISSIMILAR_GROUP`. Pairs within a group are skipped.

    A Jaccard similarity of t requires an overlap of 2t / (1 + t) of the two sets' mean size. So in
    any matching pair, at least one text shares that fraction of its shingles with other components.
    """
    weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    residual_weights = weights.groupBy("bucket").agg(
        (F.sum("weight") - F.max("weight")).alias("weight")
    )
    hot_buckets = residual_weights.filter(
        F.col("weight") > _HOT_BUCKET_BLOCKS * similarity.block_weight
    )
    hot_buckets = materialize(hot_buckets.select("bucket"), "crowded")
    if hot_buckets.isEmpty():
        return members.withColumn("group", F.col("component"))

    hot_members = (
        lookup_join(members, hot_buckets, "bucket").select("id", "component").distinct()
    )
    shingle_lists = map_text_chunks(
        partial(_compute_shingle_lists, similarity), "array<long>", F.col("text")
    )
    shingles = lookup_join(
        texts, materialize(hot_members, "inside"), "id", hot_keys=()
    ).select("id", "component", F.explode_outer(shingle_lists).alias("shingle"))
    shingles = materialize(shingles, "shingles")
    is_common = (F.min("component") != F.max("component")).alias("is_common")
    common_shingles = materialize(
        shingles.groupBy("shingle").agg(is_common).filter("is_common"), "common"
    )

    percent = similarity.percent
    has_enough_overlap = (100 + percent) * F.count(
        "is_common"
    ) >= 2 * percent * F.count("*")
    group = F.when(~has_enough_overlap, _DISSIMILAR_GROUP).alias("group")
    groups = (
        lookup_join(shingles, common_shingles, "shingle", how="left")
        .groupBy("id")
        .agg(group)
    )
    members = lookup_join(
        members, materialize(groups, "groups"), "id", how="left", hot_keys=()
    )
    return members.withColumn("group", F.coalesce("group", "component"))


def _compute_shingle_lists(similarity: SimilarityConfig, chunk: pa.Array) -> pa.Array:
    shingle_sets = compute_shingle_sets(chunk, similarity.shingle_words)
    return pa.array(
        [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
    )


def _compute_sketches(similarity: SimilarityConfig, chunk: pa.Array) -> pa.Array:
    shingle_sets = compute_shingle_sets(chunk, similarity.shingle_words)
    fields = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "signature": to_binary(
            compute_signatures(shingle_sets, similarity.n_slots).astype(_SLOT_TYPE)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _filter_by_set_size(
    similarity: SimilarityConfig, pair_mask: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Mask out pairs whose set sizes differ too much to reach the similarity threshold."""
    return pair_mask & (
        100 * np.minimum.outer(sizes, sizes)
        >= similarity.percent * np.maximum.outer(sizes, sizes)
    )


def _screen_candidates(
    similarity: SimilarityConfig, columns: list[str], rows: pa.Table, tiles: list[slice]
) -> pa.RecordBatch:
    """Keep rows with a likely match in their tile, skipping pairs that share an earlier band."""
    side, group, band, sizes = (
        rows[c].to_numpy() for c in ("side", "group", "band", "n_shingles")
    )
    signatures = from_binary(rows["signature"], _SLOT_TYPE, similarity.n_slots)
    needs_verification = np.zeros(len(rows), bool)
    for tile in tiles:
        pairs = _filter_by_set_size(
            similarity, candidate_pair_mask(side[tile], group[tile]), sizes[tile]
        )
        pairs = np.argwhere(pairs) + tile.start
        for batch in np.split(pairs, range(4096, len(pairs), 4096)):
            slot_matches = signatures[batch[:, 0]] == signatures[batch[:, 1]]
            is_likely = (
                slot_matches.sum(axis=1, dtype=np.int16) >= similarity.least_agreement
            )
            by_band = slot_matches[is_likely].reshape(
                -1, similarity.bands, similarity.band_slots
            )
            shares_earlier_band = by_band[:, : band[tile.start]].all(axis=2).any(axis=1)
            needs_verification[batch[is_likely][~shares_earlier_band]] = True
    return rows.select(columns).to_batches()[0].filter(needs_verification)


def _verify_candidates(
    similarity: SimilarityConfig, rows: pa.Table, tiles: list[slice]
) -> pa.RecordBatch:
    """Return a spanning forest of the matches within each tile, verified on full shingle sets."""
    ids, side, group = (rows[name].to_numpy() for name in ("id", "side", "group"))
    _, first_rows, text_index = np.unique(ids, return_index=True, return_inverse=True)
    shingle_sets = compute_shingle_sets(
        rows["text"].take(first_rows).combine_chunks(), similarity.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])[text_index]
    labels, node = np.unique(rows["component"].to_numpy(), return_inverse=True)
    root = np.arange(len(labels))

    for tile in tiles:
        pair_mask = _filter_by_set_size(
            similarity, candidate_pair_mask(side[tile], group[tile]), sizes[tile]
        )
        for row in np.flatnonzero(pair_mask.any(axis=1)) + tile.start:
            in_other_component = root[node[tile]] != root[node[row]]
            candidates = (
                np.flatnonzero(pair_mask[row - tile.start] & in_other_component)
                + tile.start
            )
            if len(candidates):
                overlaps = _intersection_sizes(
                    shingle_sets[text_index[row]],
                    [shingle_sets[i] for i in text_index[candidates]],
                )
                union_sizes = sizes[row] + sizes[candidates] - overlaps
                matches = candidates[100 * overlaps >= similarity.percent * union_sizes]
                union_sets(root, np.full(len(matches), node[row]), node[matches])

    merged_nodes = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch({"a": labels[root[merged_nodes]], "b": labels[merged_nodes]})


def _intersection_sizes(query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Count the elements each candidate shares with `query`. Sets must be sorted and non-empty."""
    elements = np.concatenate(candidates)
    in_query = query.take(np.searchsorted(query, elements), mode="clip") == elements
    return np.add.reduceat(
        in_query, np.cumsum([0, *map(len, candidates[:-1])]), dtype=np.int64
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
