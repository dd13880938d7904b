"""Corpus table reader and column helpers shared by the operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.sources.tables import resolve_table_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings`, `pages` or `conversations`."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, table_name))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Select `columns` and nest the original columns in a `row` struct to avoid name collisions."""
    return df.select(
        *(c.alias(name) for name, c in columns.items()), F.struct("*").alias("row")
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, chosen deterministically. Rows with a null id are all kept.

    The id column alone is checked for duplicates first, so full rows are not shuffled when the
    ids are already unique.
    """
    keyed = nest_row(df, id=F.col(id_column)).filter(F.col("id").isNotNull())
    if keyed.groupBy("id").count().filter(F.col("count") > 1).isEmpty():
        return df
    deduplicated = keyed.groupBy("id").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return deduplicated.select("row.*").union(df.filter(F.col(id_column).isNull()))


def bounded_sample(df: DataFrame, n_rows: int, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` of the `n_rows` rows to fit a model or index."""
    sample_hash = F.xxhash64(F.lit("sample"), key)
    # Pre-filter so that the limit collects about `max_rows` rows in total rather than per task.
    candidates = df.filter(
        sample_hash / 2.0**64 + 0.5 <= 1.1 * max_rows / max(n_rows, 1)
    )
    return candidates.orderBy(sample_hash).limit(max_rows)
