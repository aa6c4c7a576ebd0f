"""URL filtering by site rules (host and path) and by patterns, all found through one index.

Every rule is indexed by the rarest of the words that a URL must hold for it.  The words of a URL
fetch the few rules that can match it, and only those are compared or run as regular expressions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.batches import add_columns
from eventlens.sources.tables import table_path


class SiteRule(NamedTuple):
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str


class PatternRule(NamedTuple):
    """Decides URLs that match ``pattern``; every match holds all of ``words`` (lower case) as whole words."""
    verdict: str
    words: tuple[str, ...]
    pattern: str


SITE_RULES = (SiteRule("allow", "com", "/"), SiteRule("block", "example.com", "/en/"), SiteRule("allow", "www.example.com", "/en/"),
              SiteRule("block", "net", "/es/"), SiteRule("block", "net", "/fr/"))

PATTERN_RULES = (
    PatternRule("block", ("cheap", "pills"), r"://[^/?#]*\bcheap-pills\b"),
    PatternRule("block", ("free", "bets"), r"://[^/?#]*\bfree-bets\b"),
    PatternRule("block", ("casino",), r"\bcasino\b"),
    PatternRule("block", ("adult",), r"://[^/?#]*\badult(-|\.)"),
    PatternRule("block", ("login", "redirect"), r"/login\b.*[?&]redirect="),
)

WORD = re.compile(r"[a-z0-9]+")


def needed_words(rule: SiteRule | PatternRule) -> tuple[str, ...]:
    """Words that every URL holds which the rule decides: of a path, those that end within it."""
    if isinstance(rule, PatternRule):
        return rule.words
    return (*WORD.findall(rule.host), *(w.lower() for w in re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", rule.path)))


def word_counts(pages: DataFrame, rules: tuple[SiteRule | PatternRule, ...]) -> dict[str, int]:
    """How many URLs' words, over all pages, equal each word that the rules need."""
    named = sorted({w for r in rules for w in needed_words(r)})
    words = pages.select(F.explode(F.split(F.lower("url"), "[^a-z0-9]+")).alias("word"))
    return {r.word: r["count"] for r in words.where(F.col("word").isin(named)).groupBy("word").count().collect()}


def judge_urls(pages: DataFrame, sites: tuple[SiteRule, ...] = SITE_RULES, patterns: tuple[PatternRule, ...] = PATTERN_RULES,
               otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a column ``url``.

    The longest site rule that fits wins and is named in ``rule``.  Without one, the first
    pattern rule that matches decides, and ``otherwise`` stands where none does.  Null URLs
    and those without ``://`` have an empty host and path.
    """
    rules = (*sorted(sites, key=lambda r: -len(r.host + r.path)), *patterns)  # the first that fits decides
    counts = word_counts(pages, rules)
    index: dict[str, list[int]] = {}
    for k, rule in enumerate(rules):
        rarest = min(needed_words(rule), key=lambda w: (counts.get(w, 0), w), default="")
        index.setdefault(rarest, []).append(k)

    def judge(url: str) -> tuple[str, str, str | None, str]:
        _, mark, rest = url.partition("://")
        address = re.split(r"[?#]", rest, maxsplit=1)[0]
        host, slash, path = address.partition("/")
        host, path, low = re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path, url.lower()
        for k in sorted({k for w in {"", *WORD.findall(low)} for k in index.get(w, ())}):
            rule = rules[k]
            if isinstance(rule, PatternRule):
                if re.search(rule.pattern, low):
                    return host, path, None, rule.verdict
            elif mark and f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path):
                return host, path, rule.host + rule.path, rule.verdict
        return host, path, None, otherwise

    def make(urls: pa.Array) -> list[pa.Array]:
        found = [judge(u or "") for u in urls.to_pylist()]
        return [pa.array([f[i] for f in found], pa.string()) for i in range(4)]

    return add_columns(pages, "url", "host string, path string, rule string, verdict string", make)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, the site rule that fits and the verdict."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
