"""Test URL rules and block propagation via redirects and canonical links on synthetic pages."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from crosspaths.llm.queries import URL_RULES
from crosspaths.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from crosspaths.llm.urls import extract_target_urls, resolve_url
from tests.llm.corpora import with_conflicting_columns
from tests.support import bag, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def make_meta_refresh_html(target):
    return f"<META content='0; URL={target}' http-equiv=Refresh>"


def run_filter_urls(spark, pages, rules=URL_RULES, redirects=None):
    pages_df = with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA))
    redirects_df = redirects and make_df(spark, redirects, "url string, target string")
    return filter_urls(pages_df, create_rule_table(spark, rules), redirects_df)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("x://net/", "net", "/", "net/", BLOCK),
        ("http://example.net?next=/en/", "example.net", "", None, ALLOW),
        ("http://example.net:80/de/", "example.net:80", "/de/", None, ALLOW),
        ("http://internet/", "internet", "/", None, ALLOW),
        (
            "https://m.example.com/de/",
            "m.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        ("https://example.com/de", "example.com", "/de", None, ALLOW),
        ("https://É.org/fr/a://b", "É.org", "/fr/a://b", "org/fr/", ALLOW),
        ("example.net/de/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    expected.append(expected[0])

    result = run_filter_urls(spark, [(None, row[0], None) for row in expected])

    assert bag(result.select("url", "host", "path", "rule", "verdict")) == bag(expected)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(cluster_like):
    pages = [
        (
            1,
            "http://mirror.test/a",
            "<p>filler</p>" * 50_000 + make_canonical_html("https://spam.net/a#top"),
        ),
        (2, "http://mirror.test/old/b", make_meta_refresh_html("../a")),
        (3, "https://example.net/en/", make_canonical_html("//mirror.test/a")),
        (4, "http://short.test/0", ""),
        (5, "http://clean.test/", make_canonical_html("/home")),
        (
            6,
            "http://clean.test/x",
            f"<!-- {make_canonical_html('http://spam.net/')} -->",
        ),
        (7, "http://example.com/de/", make_meta_refresh_html("http://landing.test")),
        (8, "https://landing.test/", None),
        *(
            (i, f"http://copy.test/{i}", make_canonical_html("http://spam.net/a"))
            for i in range(100, 300)
        ),
    ]
    chain = [
        (f"http://short.test/{i}", f"http://short.test/{i + 1}") for i in range(12)
    ]
    redirects = [
        *chain,
        ("http://short.test/12", "http://mirror.test/old/b"),
        (None, "x://net/"),
    ]

    result = run_filter_urls(cluster_like, pages, redirects=redirects)

    assert bag(result.select("page_id", "verdict", "blocked_alias")) == bag(
        [
            *(
                (page_id, BLOCK, "spam.net/a")
                for page_id in [1, 2, 4, *range(100, 300)]
            ),
            *((page_id, ALLOW, None) for page_id in (3, 5, 6)),
            (7, BLOCK, None),
            (8, BLOCK, "example.com/de/"),
        ]
    )


def test_allow_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        (BLOCK, "a.test", "/"),
        (ALLOW, "A.test", "/"),
        (BLOCK, "b.test", None),
        (BLOCK, None, "/"),
        ("maybe", "c.test", "/"),
    ]
    pages = [
        (1, "http://a.test/", ""),
        (2, "http://b.test", ""),
        (3, "http://c.test/", ""),
    ]

    verdicts = run_filter_urls(spark, pages, rules).select("page_id", "rule", "verdict")

    assert bag(verdicts) == bag(
        [(1, "a.test/", ALLOW), (2, "b.test", BLOCK), (3, None, ALLOW)]
    )


def test_empty_rule_table_allows_all_urls(spark):
    assert (
        run_filter_urls(spark, [(1, "http://a.net/", "")], []).first()["verdict"]
        == ALLOW
    )


def test_relative_url_resolution_matches_urljoin(spark):
    base = "http://a.test/b/c/d?q"
    references = "g ./g g/ /g //g.test/h ?y g?y . .. ../g ../../../g g/../h http://x.test/".split()

    resolved = make_df(spark, zip(references), "reference string").select(
        resolve_url(lit(base), col("reference"))
    )

    assert [row[0].partition("://")[2] for row in resolved.collect()] == [
        urljoin(base, reference).partition("://")[2] for reference in references
    ]


def test_extracts_targets_only_from_valid_canonical_and_refresh_tags(spark):
    html = (
        '<link rel="stylesheet" href="/style.css"><meta name="description" content="5; url=/no">'
        f"<script>{make_canonical_html('/in-script')}</script><meta http-equiv='refresh' content='30'>"
        "<LINK HREF=/yes?a=1&amp;b=2 REL=Canonical>"
        + make_canonical_html("mailto:nobody")
    )

    targets = spark.range(1).select(
        extract_target_urls(lit("http://a.test/"), lit(html))
    )

    assert targets.first()[0] == ["://a.test/yes?a=1&b=2", None]
