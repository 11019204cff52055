"""Tests for URL filtering. All URLs and pages are synthetic."""

import random
from collections import Counter

import pytest

from quotelake.llm.jobs import URL_RULES
from quotelake.llm.url_filter import (
    extract_declared_links,
    filter_urls,
    infer_canonical_links,
)
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"
LINKS_SCHEMA = "one string, other string"


def run_url_filter(spark, urls: list, links: list, rules: list = URL_RULES) -> list:
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    pages_df = with_conflicting_columns(
        pages_df, "host", "verdict", "node", "root", "domain"
    )
    rules = spark.createDataFrame(rules, RULES_SCHEMA)
    links = spark.createDataFrame(links, LINKS_SCHEMA)
    return filter_urls(pages_df, rules, links).collect()


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 50_000 + "net"
    expected = [
        ("http://a.net/x", "a.net", "/x", "net/", "block"),
        ("http://a.net/x", "a.net", "/x", "net/", "block"),
        (
            "https://M.Example.NET/en/1?q#f",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("x://Ü.org/fr/?u=http://b.net/", "Ü.org", "/fr/", "org/fr/", "allow"),
        ("http://a.net?x=/y", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://tie.io/", "tie.io", "/", "tie.io", "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *URL_RULES,
        ("block", "tie.io", None),
        ("allow", "TIE.io", ""),
        ("block", None, ""),
    ]
    rows = run_url_filter(
        spark, [row[0] for row in expected], [], [*rules, (None, "com", "/"), rules[0]]
    )
    assert Counter((r.url, r.host, r.path, r.rule, r.verdict) for r in rows) == Counter(
        expected
    )
    assert_columns_preserved(rows[0], "node", "root", "domain")


def test_host_with_many_rules_matches_brute_force(spark):
    rng = random.Random(10)

    def make_random_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("abü/", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), host, make_random_path(7))
        for host, count in [
            ("big.io", 3000),
            ("a.big.io", 40),
            ("b.big.io", 8),
            ("io", 8),
        ]
        for _ in range(count)
    ]
    hosts = ["big.io", "a.big.io", "x.a.big.io", "b.big.io", "notbig.io", "big.org"]
    urls = [f"http://{rng.choice(hosts)}{make_random_path(9)}" for _ in range(600)]
    rows = run_url_filter(spark, [*urls, urls[0], "http://big.io", None], [], rules)
    assert len(rows) == len(urls) + 3
    for row in rows:
        matching_rules = [
            (-len(host + prefix), -len(host), verdict, host + prefix)
            for verdict, host, prefix in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(prefix)
        ]
        assert (row.verdict, row.rule) == min(matching_rules, default=("allow", None))[
            -2:
        ]


def test_block_propagates_to_aliases_for_host_with_many_rules(spark):
    rules = [("block", "big.io", f"/user{n}/") for n in range(1000)]
    links = [(f"http://short.io/{n}", f"http://big.io/user{n}/post") for n in (7, 7000)]
    rows = run_url_filter(spark, [short_url for short_url, _ in links], links, rules)
    assert {row.path: row.verdict for row in rows} == {"/7": "block", "/7000": "allow"}


def test_block_propagates_to_all_aliases_unless_explicitly_allowed(spark):
    hops = [f"http://hop{n * 7 % 12}.io/" for n in range(12)]
    allowed = "http://a.org/fr/"
    via_allowed = "https://behind.io"
    disconnected = "http://apart.io/"
    links = [
        *zip(hops, hops[1:]),
        ("http://uncrawled.net/x", hops[-1]),
        (allowed, hops[0]),
    ]
    links += [
        ("http://BEHIND.io/#top", allowed),
        (disconnected, "http://b.org/fr/"),
        (disconnected, disconnected),
    ]
    links += [
        (disconnected, None),
        (None, hops[0]),
        ("nonsense", hops[0]),
        (f"{disconnected}?other", hops[0]),
    ]
    rows = run_url_filter(
        spark,
        [hops[0], hops[5], allowed, via_allowed, disconnected, None, "nonsense"],
        links,
    )
    assert {row.url: (row.verdict, row.blocked_alias) for row in rows} == (
        dict.fromkeys([hops[0], hops[5], via_allowed], ("block", "uncrawled.net/x"))
        | dict.fromkeys([allowed, disconnected, None, "nonsense"], ("allow", None))
    )


def test_extracts_canonical_and_refresh_links_from_html(spark):
    targets = {
        '<link rel="canonical" href="http://b.io/x?a=1&amp;b=2">': "http://b.io/x?a=1&b=2",
        "<LINK\nHREF='//c.io/y'\nREL=canonical />": "https://c.io/y",
        "<link rel=canonical href=/top>": "https://a.io/top",
        '<link rel="canonical" href="../up/./z?q=/../">': "https://a.io/one/up/z?q=/../",
        '<link rel="canonical" href="?page=2">': "https://a.io/one/two/page?page=2",
        "<meta http-equiv=Refresh content=\"0; URL='next'\">": "https://a.io/one/two/next",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css">': None,
        '<link rel="canonical" href="mailto:nobody">': None,
        '<!-- <link rel="canonical" href="/old"> -->': None,
        "<script>let s = '<link rel=canonical href=/js>'</script>": None,
        "canonical" + "<link " * 100_000: None,
        "": None,
        None: None,
    }
    urls = [f"https://a.io/one/two/page?n={n}" for n in range(len(targets))]
    pages = [*zip(urls, targets), (None, next(iter(targets)))]
    links_df = extract_declared_links(
        spark.createDataFrame(pages, "url string, html string")
    )
    assert dict(links_df.collect()) == {
        url: target for url, target in zip(urls, targets.values()) if target
    }


def test_non_canonical_urls_do_not_bypass_block_rules(spark):
    targets = {
        "http://me@WWW.a.net.:80/x": "http://a.net/x",
        "https://example.com/en/..//de/index.html#top": "https://example.com/de/",
        "http://m.b.io/?utm_source=feed&page=2&ref=x": "http://b.io/?page=2",
        "http://a.net": "http://a.net/",
    }
    urls = [*targets, "http://m.io/plain?q=1#top", "nonsense", None]
    links = infer_canonical_links(
        spark.createDataFrame(zip(urls), "url string")
    ).collect()
    assert dict(links) == targets
    blocked = {
        row.url for row in run_url_filter(spark, urls, links) if row.verdict == "block"
    }
    assert blocked == {url for url in targets if "b.io" not in url}


@pytest.mark.parametrize("urls", [[], ["http://a.net/"]])
def test_empty_rule_set_allows_all_urls(spark, urls):
    assert [row.verdict for row in run_url_filter(spark, urls, [], [])] == [
        "allow"
    ] * len(urls)
