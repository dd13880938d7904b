"""URL allowlist and blocklist filtering using hashed host suffixes and path prefixes.

A rule consists of a host and a path. It matches URLs on that host or its subdomains whose path
starts with the rule's path. Matching is an equi-join, so its cost does not depend on the number of
rules: each URL is expanded into candidate expressions, their 4-byte hash prefixes are looked up in
a compact table, and only the hits are verified against full SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.llm.corpus import ascii_lower, nest_row, read_corpus, url_host, url_path
from odoflow.operators.lookup import lookup_join
from odoflow.sources.scratch import materialize

RULE_SCHEMA = "verdict string, host string, path string"
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def apply_url_rules(
    df: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule` (the best match) and `verdict`.

    `rules` follows `RULE_SCHEMA`. The longest matching rule takes precedence, with ties broken by
    the longer host and then in favor of `block`. A rule without a host is ignored, a rule without
    a path matches all paths, and any verdict other than `allow` is treated as `block`.

    All rows are returned, including duplicates. Unmatched URLs get a null rule and the `default`
    verdict, as do null URLs and URLs without `://`, whose host and path are empty. URLs may be of
    any length, and either DataFrame may be empty.
    """
    digests = materialize(_hash_rules(rules), "url_rules")
    prefixes = materialize(digests.select("prefix").distinct(), "url_prefixes")
    # The collected sets are bounded by the longest rule's length, regardless of the rule count.
    label_counts, path_lengths = digests.agg(
        F.collect_set("n_labels"), F.collect_set("path_length")
    ).first()

    url = F.col(url_column).cast("string")
    urls = nest_row(df, host=url_host(url), path=url_path(url))
    candidates = _with_digest(
        _explode_url_prefixes(urls.select("host", "path"), label_counts, path_lengths)
    )
    hits = lookup_join(candidates, prefixes, "prefix", how="left_semi").select(
        "host", "path", "digest"
    )
    matches = lookup_join(hits, digests.select("digest", "ranked"), "digest")
    best_matches = matches.groupBy("host", "path").agg(F.max("ranked").alias("winner"))

    joined = lookup_join(
        urls, materialize(best_matches, "url_verdicts"), "host", "path", how="left"
    )
    added_columns = ("host", "path", "rule", "verdict")
    return joined.select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in added_columns
        ),
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    rules = rules.filter(F.col("host") != "").select(
        F.when(F.col("verdict") == "allow", "allow")
        .otherwise("block")
        .alias("verdict"),
        ascii_lower(F.col("host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("start"),
    )
    rule = F.concat("suffix", "start")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("suffix").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return _with_digest(rules).select(
        "prefix",
        "digest",
        precedence.alias("ranked"),
        F.size(F.split("suffix", r"\.")).alias("n_labels"),
        F.length("start").alias("path_length"),
    )


def _explode_url_prefixes(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into host suffixes and path prefixes of the lengths used by the rules."""

    def explode_lengths(lengths: list[int], limit: Column) -> Column:
        return F.explode(
            F.filter(F.lit(sorted(lengths)).cast("array<int>"), lambda n: n <= limit)
        )

    return (
        urls.withColumn(
            "n_labels", explode_lengths(label_counts, F.size(F.split("host", r"\.")))
        )
        .withColumn("suffix", F.expr("substring_index(host, '.', -n_labels)"))
        .withColumn("path_length", explode_lengths(path_lengths, F.length("path")))
        .withColumn("start", F.left("path", "path_length"))
    )


def _with_digest(expressions: DataFrame) -> DataFrame:
    # Hosts cannot contain `#`, so distinct (host, path) pairs never concatenate to the same string.
    digest = F.unhex(F.sha2(F.concat_ws("#", "suffix", "start"), 256))
    prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") - 2**31
    return expressions.withColumn("digest", digest).withColumn(
        "prefix", prefix.cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `CRAWL_RULES` to each page's URL. Unmatched URLs are allowed."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(CRAWL_RULES, RULE_SCHEMA)).drop(
        "url"
    )
