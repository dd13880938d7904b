"""Pairwise comparison within hash buckets, partitioned into tiles of bounded size.

Each member has a `bucket`, `id`, `weight` and `group`; members of the same group are not compared.
A bucket is split into blocks, and a tile is one block or a pair of blocks. The tiles cover every
cross-group pair exactly once, without capping buckets or materializing pairs as rows. A bucket's
largest group by weight gets dedicated blocks, which are never paired with each other.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.operators.lookup import fits_broadcast, lookup_join
from odoflow.sources.scratch import materialize

# A member's side in a tile: LEFT is compared with RIGHT, and BOTH members with each other.
BOTH, LEFT, RIGHT = 0, 1, 2

_BATCH_ROWS = 1024
# Maximum number of block ids per array when exploding the blocks a member is paired with.
_LISTED_BLOCKS = 65_536

TileFunction = Callable[[pa.Table, list[slice]], pa.RecordBatch]


def filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple groups, adding the bucket's minimum id as `leader`."""
    is_multi_group = (F.min("group") != F.max("group")).alias("mixed")
    buckets = members.groupBy("bucket").agg(F.min("id").alias("leader"), is_multi_group)
    multi_group_buckets = materialize(buckets.filter("mixed").drop("mixed"), "buckets")
    return materialize(lookup_join(members, multi_group_buckets, "bucket"), "members")


def deal_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members to tiles, returning one row with `tile` and `side` per assignment."""
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = group_weights.groupBy("bucket").agg(
        F.max_by("group", "weight").alias("crowd"),
        F.max("weight").alias("crowd_weight"),
        F.sum("weight").alias("total"),
    )
    hot_weight = F.when(F.col("total") > block_weight, F.col("crowd_weight")).otherwise(
        0
    )
    layout = bucket_stats.filter(F.col("total") > F.col("crowd_weight")).select(
        "bucket",
        F.when(hot_weight > 0, F.col("crowd")).alias("crowd"),
        F.ceil(hot_weight / block_weight).alias("n_crowded"),
        F.ceil((F.col("total") - hot_weight) / block_weight).alias("n_mixed"),
    )

    n_mixed = F.col("n_mixed")
    n_hot = F.col("n_crowded")
    in_hot_group = F.col("group") == F.col("crowd")
    salt = F.xxhash64("bucket", "id")
    block = F.when(in_hot_group, n_mixed + F.pmod(salt, n_hot)).otherwise(
        F.pmod(salt, n_mixed)
    )
    n_paired = F.when(in_hot_group, n_mixed).otherwise(n_mixed + n_hot)
    other_block = F.col("other")
    range_end = F.least(other_block + _LISTED_BLOCKS, n_paired) - 1
    tile = F.least(block, other_block) * (n_mixed + n_hot) + F.greatest(
        block, other_block
    )
    side = (
        F.when(block == other_block, BOTH)
        .when(block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    return (
        lookup_join(members, materialize(layout, "layout"), "bucket")
        .withColumn(
            "other",
            F.explode(F.sequence(F.lit(0), n_paired - 1, F.lit(_LISTED_BLOCKS))),
        )
        .withColumn("other", F.explode(F.sequence(other_block, range_end)))
        .select(*members.columns, tile.alias("tile"), side.alias("side"))
    )


def join_tile_contents(tiles: DataFrame, contents: DataFrame) -> DataFrame:
    """Join tile members to their rows on `id`. Ids paired with a large group fan out to many tiles."""
    tiles = materialize(tiles, "tiles")
    return (
        lookup_join(contents, tiles, "id")
        if fits_broadcast(tiles)
        else lookup_join(tiles, contents, "id")
    )


def map_tiles(members: DataFrame, tile_fn: TileFunction, schema: str) -> DataFrame:
    """Apply `tile_fn` to batches of complete tiles, passing the rows and each tile's row slice."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in _rebatch_by_tile(batches):
            yield tile_fn(
                table.combine_chunks(), [slice(*pair) for pair in pairwise(offsets)]
            )

    partitioned = members.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side"
    )
    return partitioned.mapInArrow(process_partition, schema)


def candidate_pair_mask(side: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Return a strictly upper-triangular mask of the pairs to compare within a tile."""
    is_comparable = (side[:, None] != side) | (side == BOTH)
    return np.triu(is_comparable & (group[:, None] != group), 1)


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            table = pa.Table.from_batches([*pending, batch.slice(start, _BATCH_ROWS)])
            bucket = table["bucket"].to_numpy()
            tile = table["tile"].to_numpy()
            is_boundary = (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])
            offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
            if offsets[-1]:
                yield table.slice(0, offsets[-1]), offsets
            pending = table.slice(offsets[-1]).to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, [0, len(table)]
