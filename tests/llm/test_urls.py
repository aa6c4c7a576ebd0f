"""URL verdicts on made-up addresses, and the rule index against running every pattern."""

import re

from eventlens.llm.urls import PATTERN_RULES, SiteRule, judge_urls

CASES = [
    ("http://Example.COM/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://b.net/fr/2", "b.net", "/fr/2", "net/fr/", "block"),
    ("https://b.net/de/2", "b.net", "/de/2", None, "allow"),
    ("https://free-bets.b.net/de/2", "free-bets.b.net", "/de/2", None, "block"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://a.com?q=/", "a.com", "", None, "allow"),
    ("no address", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    for r in judge_urls(pages).collect():
        assert (r.url, r.host, r.path, r.rule, r.verdict) == CASES[r.page_id]
    assert judge_urls(pages.where("false")).count() == 0


def test_index_misses_no_pattern(spark):
    words = ["casino", "cheap-pills", "free-bets", "adult-x", "login?redirect=1", "news", "pills", "bets"]
    urls = [f"http://{a}.org/{b}" for a in words for b in words]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), sites=())
    for r in found.collect():
        assert r.verdict == ("block" if any(re.search(p.pattern, r.url) for p in PATTERN_RULES) else "allow"), r.url


def test_index_misses_no_site(spark):
    sites = (SiteRule("block", "b.org", "/News"), SiteRule("allow", "org", "/News/x"), SiteRule("block", "é", "/"), SiteRule("block", "a-b.org", ""))
    urls = [f"http://{host}{path}" for host in ("b.org", "x.b.org", "a-b.org", "é", "borg") for path in ("", "/", "/News", "/Newsroom", "/News/x", "/news/x")]
    for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), sites, ()).collect():
        fits = [s for s in sites if (r.host == s.host or r.host.endswith("." + s.host)) and r.path.startswith(s.path)]
        best = max(fits, key=lambda s: len(s.host + s.path), default=None)
        assert (r.rule, r.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow")), r.url
