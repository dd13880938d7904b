"""Deterministic pseudorandom values derived by hashing a row's key columns.

Unlike `rand` and `uuid`, they are independent of partitioning and stable across task retries
after an executor is lost.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_integer(
    salt: str, bounds: tuple[int, int], seed: int, *key_cols: Column | str
) -> Column:
    """Return a uniform bigint within inclusive bounds. Different salts give independent values."""
    low, high = bounds
    return (
        F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols), F.lit(high - low + 1))
        + low
    )


def random_uuid(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic lowercase UUID in version 4 format."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), *key_cols), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )
