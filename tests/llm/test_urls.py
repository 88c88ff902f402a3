"""Test URL classification against a brute-force check of every rule on every URL. The URLs are synthetic."""

import re

import pytest

from ratinglens.llm import queries, queries_sql
from ratinglens.llm.urls import classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, make_df

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"

URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?next=/es/",
    "HTTP://WWW.Example.ORG/es/1#top",
    "http://example.org/ES/",
    "http://example.org/en/1",
    "http://a.b.c.d.e.f.example.org/en/17?x=http://b.com/de/",
    "http://example.org/en/2",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://ÄB.com/de/\nü",
    "http://com/fr/",
    "http://telecom/de/",
    "http://x.com/de/" + "long/" * 50_000,
]


def compute_reference_verdict(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.mark.parametrize("session, prefix_digits", [("spark", 8), ("no_broadcast", 1)])
def test_verdicts_are_exact_even_if_hash_prefixes_collide(
    request, session, prefix_digits
):
    spark = request.getfixturevalue(session)
    rows = [*enumerate(URLS), (None, URLS[6]), *[(8, URLS[8])] * 2000]
    pages_df = with_conflicting_columns(make_df(spark, PAGES, rows))
    rules_df = make_df(spark, RULES, queries.URL_RULES)
    classified_df = classify_urls(pages_df, rules_df, prefix_digits=prefix_digits)
    assert_rows(
        classified_df,
        [(page_id, *compute_reference_verdict(url)) for page_id, url in rows],
    )


def test_breaks_ties_by_longer_host_then_block_verdict(spark):
    rules = [
        ("a.io", "/", "allow"),
        ("io", "/bc", "block"),
        ("B.io", None, "allow"),
        ("b.io", "", "block"),
    ]
    rules += [(None, "/", "allow"), ("c.io", "/", None)]
    pages_df = make_df(
        spark, PAGES, [(1, "x://a.io/bc"), (2, "x://b.io"), (3, "x://c.io/")]
    )
    classified_df = classify_urls(
        pages_df, make_df(spark, RULES, rules), default="block"
    ).select("page_id", "rule", "verdict")
    assert_rows(
        classified_df, [(1, "a.io/", "allow"), (2, "b.io", "block"), (3, None, "block")]
    )


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        make_df(spark, PAGES, []), make_df(spark, RULES, queries.URL_RULES)
    ).isEmpty()
    unmatched_df = classify_urls(
        make_df(spark, PAGES, [(1, "x://a.io/")]), make_df(spark, RULES, [])
    )
    assert_rows(unmatched_df, [(1, "a.io", "/", None, "allow")])


def test_query_matches_reference_sql(spark, larger_data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, larger_data_dir),
        queries_sql.URL_VERDICTS,
        larger_data_dir,
    )
