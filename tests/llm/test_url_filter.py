"""Url filter against a plain search of the rules."""

from __future__ import annotations

import re

from vitalspark.llm import url_filter

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("Shop.example.com", "/one.html", "block"), ("example.net", "/en/", "block"), ("", "/x/", "block"), ("a.b", "/", None),
]
# Addresses made up for the test.
URLS = [
    None, "", "example.net/en/", "http://example.net", "http://example.net/", "http://EXAMPLE.net/en/a?x#y", "https://a.b.example.net/en/q/r",
    "http://myexample.com/de/x", "http://x.example.com/de/x", "http://example.com/de", "http://x.org/fr/1/2/", "http://shop.example.com/one.html?z",
    "http://shop.example.com/one.html/two", "x://" + "a." * 3000 + "net/" + "b/" * 3000, "http://h.net?q=://z.org/fr/", "http://two\nlines.net/a\nb",
]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [
        (-len(h + p), (h + p).lower() if p == "/" else h.lower() + p, v)
        for h, p, v in RULES
        if h and v and (host == h.lower() or host.endswith("." + h.lower())) and (path.startswith(p) if p.endswith("/") else path == p)
    ]
    return (host, path, *(min(fits)[1:] if fits else (None, "allow")))


def test_verdicts_equal_a_plain_search(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS + URLS[:5])], "page_id long, url string, verdict string")
    listed = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for blocks in (1, 1 << 10):  # a full filter lets every key through to the join
        rows = url_filter.judge_urls(pages, listed, blocks=blocks).collect()
        assert len(rows) == len(URLS) + 5
        for r in rows:
            assert (r.host, r.path, r.rule, r.verdict) == plain(r.url), r.url


def test_empty_list_leaves_all_unlisted(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    listed = spark.createDataFrame([], "host string, path string, verdict string")
    assert url_filter.judge_urls(pages, listed, unlisted="block").first().verdict == "block"
