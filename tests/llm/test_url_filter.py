import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from odoflow.llm import url_filter
from odoflow.llm.corpus import read_corpus
from odoflow.llm.url_filter import (
    CRAWL_RULES,
    RULE_SCHEMA,
    apply_url_rules,
    url_verdicts,
)
from odoflow.session import session_settings
from tests.llm.support import STRESS_CONF, table, with_colliding_columns
from tests.support import sort_rows, collect_sorted_rows

# The URLs in this file are synthetic test data.
HOSTS = [
    "org",
    "example.org",
    "A.Example.ORG",
    "notexample.org",
    "x.com",
    "x.com:80",
    "É.org",
    "",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/",
    "/ES/1",
    "/en/1",
    "/en/19?q=/es/",
    "/fr/\n#x",
    "/de/é",
    "?a/de/",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.org/es/",
    "a?b://org/",
    "://.org/",
    "x://" + "a." * 20_000 + "org/",
]


def expected_verdict(url, rules=CRAWL_RULES):
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_query_matches_reference_implementation(spark, fleet):
    pages = read_corpus(spark, fleet, "pages").collect()
    expected = [(page.page_id, *expected_verdict(page.url)) for page in pages]
    assert collect_sorted_rows(url_verdicts(spark, fleet)) == sort_rows(expected)


@pytest.mark.parametrize("settings", [{}, STRESS_CONF])
def test_handles_edge_case_urls_rule_ties_and_duplicate_rows(spark, settings):
    rules = [
        *CRAWL_RULES,
        *CRAWL_RULES,
        ("allow", "com", "/de/"),
        ("block", "x.com", "/f"),
    ]
    urls = URLS + ["http://example.org/es/1"] * 100
    pages = with_colliding_columns(table(spark, [(url,) for url in urls], "url string"))
    ignored_rules = [("block", None, "/"), ("block", "", "")]
    with session_settings(spark, settings):
        result = apply_url_rules(
            pages, table(spark, rules + ignored_rules, RULE_SCHEMA)
        )
        actual = collect_sorted_rows(
            result["url", "_salt", "host", "path", "rule", "verdict"]
        )
    assert actual == sort_rows(
        (url, "_salt", *expected_verdict(url, rules)) for url in urls
    )


def test_hash_prefix_collision_does_not_cause_false_match(spark, monkeypatch):
    original_with_digest = url_filter._with_digest
    monkeypatch.setattr(
        url_filter,
        "_with_digest",
        lambda df: original_with_digest(df).withColumn("prefix", F.lit(0)),
    )
    pages = table(spark, [(url,) for url in URLS], "url string")
    result = apply_url_rules(pages, table(spark, CRAWL_RULES, RULE_SCHEMA))
    assert collect_sorted_rows(result) == sort_rows(
        (url, *expected_verdict(url)) for url in URLS
    )


def test_handles_empty_rules_and_empty_input(spark):
    pages = table(spark, [("x://a/b",)], "url string")
    rules = table(spark, [], RULE_SCHEMA)
    result = apply_url_rules(pages, rules, default="block")
    assert collect_sorted_rows(result) == [("x://a/b", "a", "/b", None, "block")]
    assert (
        apply_url_rules(
            pages.limit(0), table(spark, CRAWL_RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
