"""Skew-aware joins between facts and a dimension table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoflow.session import get_shuffle_partitions
from odoflow.sources.tables import estimate_size_bytes

# Session config key for the broadcast threshold, compared with a dimension's stored size in bytes.
BROADCAST_SETTING = "spark.odoflow.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 10 << 20

# Session config key for the number of salt buckets per key in a streaming join.
FAN_OUT_SETTING = "spark.odoflow.streamFanOut"
_DEFAULT_FAN_OUT = 8

_MAX_TRACKED_KEYS = 10_000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "inner",
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Join batch or streaming facts to a dimension while avoiding skew from hot keys.

    A dimension within `BROADCAST_SETTING` is broadcast. A larger one uses a shuffle join, with
    hot keys salted and their dimension rows replicated. Adaptive query execution is only a
    fallback: it detects skew by compressed size, and duplicate rows compress to almost nothing.

    For a batch, hot keys are detected in one pass over the join keys. A stream cannot be scanned
    in advance, so all its keys are salted across `FAN_OUT_SETTING` buckets. To override this, set
    `hot_keys` to the hot values of the first join key, or to `()` for facts already aggregated by
    key. Spark does not push filters below a salted join, so filter the facts first.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Null keys never match, and duplicate keys
    in the dimension multiply the matching fact rows.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)

    spark, key = facts.sparkSession, F.col(keys[0])
    if hot_keys is None and not facts.isStreaming:
        key = F.xxhash64(
            *(F.col(name).try_cast(facts.schema[name].dataType) for name in keys)
        )
        hot_keys = find_hot_values(facts, key)
    if hot_keys is None:
        n_salts = F.lit(int(spark.conf.get(FAN_OUT_SETTING, str(_DEFAULT_FAN_OUT))))
    elif hot_keys:
        n_salts = F.when(key.isin(*hot_keys), get_shuffle_partitions(spark)).otherwise(
            1
        )
    else:
        return facts.join(dimension, list(keys), how)

    # Both salt sources are stable across task retries. The partition id spreads exact duplicates.
    # A micro-batch may have only one partition, but its messages differ, so hash the row instead.
    salt_source = (
        F.xxhash64(*facts.columns) if facts.isStreaming else F.spark_partition_id()
    )
    salted = facts.withColumn("_salt", F.pmod(salt_source, n_salts).cast("int"))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits within `BROADCAST_SETTING`, or False if its size is unknown."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return estimate_size_bytes(df) <= int(threshold)


def find_hot_values(df: DataFrame, column: Column) -> list:
    """Find values with more rows than an average shuffle partition, using a fixed-size sketch."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    k = F.lit(min(n_partitions, _MAX_TRACKED_KEYS))
    sketch = F.call_function("approx_top_k", column, k, F.lit(_MAX_TRACKED_KEYS))
    top_k, n_rows = df.agg(sketch, F.count("*")).first()
    return [
        value for value, approx_count in top_k if approx_count * n_partitions > n_rows
    ]


def split_hot_keys(df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with hot keys and all remaining rows.

    A key is hot if it would fill a shuffle partition on its own. Detection scans the key columns
    once. If there are no hot keys, Spark prunes the first DataFrame from the query plan.
    """
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(find_hot_values(df, key_hash))
    return df.filter(is_hot), df.filter(~is_hot)
