"""Tests for URL filtering. All hosts and URLs are synthetic."""

import pytest
from pyspark.sql.functions import format_string

from bestiary.llm.recipe import SITE_RULES
from bestiary.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_bloom_filter,
    classify_urls,
    with_possible_hit,
)
from bestiary.llm.urls import canonical_url
from tests.llm.frames import make_df, uses_python_workers, with_extra_columns
from tests.support import assert_same_rows


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("http://a.net/x", "a.net", "/x", "net/", BLOCK),
        (
            "https://A.Example.NET/en/1?q=/de/#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", BLOCK),
        ("http://example.com/de", "example.com", "/de", None, ALLOW),
        ("x://org/fr/http://b.net/", "org", "/fr/http://b.net/", "org/fr/", ALLOW),
        ("http://a.net?x=/", "a.net", "", None, ALLOW),
        ("http://planet/\nmore", "planet", "/\nmore", None, ALLOW),
        ("http://É.net:8/", "É.net:8", "/", None, ALLOW),
        ("a.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    classified_df = classify_urls(
        make_urls_df(spark, [row[0] for row in expected]),
        make_urls_df(spark, []),
        SITE_RULES,
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert not uses_python_workers(classified_df)


def test_equivalent_urls_share_a_canonical_url(spark):
    expected = [
        (
            "HTTPS://me@WWW.Site.test.:443/A/?b=2&utm_source=x&&a=1#top",
            "site.test/A?a=1&b=2",
        ),
        ("http://site.test/A?a=1&b=2", "site.test/A?a=1&b=2"),
        ("http://site.test:8080/?gclid=1", "site.test:8080"),
        ("http://site.test?not_utm_x=1", "site.test?not_utm_x=1"),
        ("file:///tmp", None),
        (None, None),
    ]
    assert_same_rows(
        make_urls_df(spark, [url for url, _ in expected]).select(
            "url", canonical_url("url")
        ),
        expected,
    )


def test_rules_override_blocklist_and_ties_resolve_to_block(spark):
    long_url = "http://long.test/" + "x" * 200_000
    blocklist_df = make_urls_df(
        spark,
        [
            "https://www.a.test/1/",
            "http://a.test/1",
            "http://b.test/1",
            long_url,
            None,
            "junk",
        ],
    )
    rules = [Rule(ALLOW, "b.test"), Rule(ALLOW, "c.test"), Rule(BLOCK, "c.test")]
    expected = [("http://a.test/1#x", BLOCK, True)] * 2 + [
        ("http://b.test/1", ALLOW, True),
        ("http://c.test/", BLOCK, False),
        (long_url, BLOCK, True),
        (long_url + "y", ALLOW, False),
        ("junk", ALLOW, False),
        (None, ALLOW, False),
    ]
    pages_df = with_extra_columns(
        make_urls_df(spark, [row[0] for row in expected]), "block", "hash", "verdict"
    )
    classified_df = classify_urls(pages_df, blocklist_df, rules).select(
        "url", "verdict", "listed", "block"
    )
    assert_same_rows(classified_df, [(*row, "extra") for row in expected])


@pytest.mark.parametrize(
    "max_filter_bytes", [64, 2**20], ids=["overfull filter", "ample filter"]
)
def test_blocks_exactly_the_blocklisted_urls(spark, max_filter_bytes):
    pages_df = spark.range(5000).select(
        "id", format_string("http://a.test/%d", "id").alias("url")
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id < 1000"), max_filter_bytes=max_filter_bytes
    )
    assert_same_rows(
        classified_df.select("id", "verdict"),
        [(n, BLOCK if n < 1000 else ALLOW) for n in range(5000)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(50_000).select(
        "id", format_string("a.test/%d", "id").alias("canonical_url")
    )
    hits_df = with_possible_hit(
        urls_df, build_bloom_filter(urls_df.filter("id < 3200"), 100), 100
    ).filter("possible_hit")
    n_true_positives, n_false_positives = hits_df.selectExpr(
        "count_if(id < 3200)", "count_if(id >= 3200)"
    ).first()
    assert n_true_positives == 3200
    assert 0 < n_false_positives < 200


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []), make_urls_df(spark, ["http://a.test/"]), SITE_RULES
        ).count()
        == 0
    )
