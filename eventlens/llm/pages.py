"""Main text of web pages, with the templates of each site removed.

Every container element (a list, a table, a ``div``, ...) is hashed with all the text it holds,
and so is every line outside the article that is nothing but links, as a menu may differ in one
entry.  Spark counts on how many different pages of a host each hash occurs; what recurs is the
site's template and goes.  So do elements whose tag, role, class or id says that they are a
menu, footer, advert, form, reader comment or the like.  If most of the text that is left lies
in the page's marked article, only that counts.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.batches import slices
from eventlens.session import work_dir
from eventlens.sources.tables import table_path

LEAST_PAGES = 5  # pages of a host with different texts that make an element a template

# Only quotes right after an equals sign enclose a value; a tag that the page's end cuts off has no text.
_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "math", "object", "canvas", "video", "audio"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
_CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "nav", "aside", "header", "footer", "form", "center", "fieldset"}
_LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar"}
# Whole names only: "comments" and "comments-list" are reader comments, "comments-on-the-budget" is not.
_NAMES = re.compile(r"(?:(?:site|page|main|global|top|bottom|left|right|post|article|user|reader)[_-]?)?"
                    r"(?:ads?|advert|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|cookies?|consent|gdpr|notices?|popup|modal|newsletter"
                    r"|subscribe|subscription|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|disqus|replies|share|sharing|social|related|widget)"
                    r"(?:[_-]?(?:\d+|list|section|area|box|container|wrapper|wrap|block|bar|banner|menu|notice|consent|inner|content|links?|items?|posts?"
                    r"|articles?|stories|form|slot|unit|thread|buttons?|icons?|media|overlay|popup|widget))*", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


def _attributes(text: str) -> dict[str, str]:
    return {k.lower(): unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(text)} if text.strip() else {}


def _unwanted(tag: str, found: dict[str, str], in_article: bool) -> bool:
    if tag in _DROPPED or tag == "header" and not in_article or "hidden" in found or found.get("aria-hidden") == "true":
        return True
    if found.get("role", "").lower() in _ROLES:
        return True
    if tag in ("html", "body", "main") or tag == "article" and not in_article:
        return False
    names = found.get("class", "").split() + ([] if tag in _LEAVES else found.get("id", "").split())  # a heading's id is a link target
    return any(_NAMES.fullmatch(name) for name in names)


class Block(NamedTuple):
    text: str
    wanted: bool
    in_article: bool


class Part(NamedTuple):
    """An element that may belong to a template: its hash, first block and the block after its last."""
    code: int
    first: int
    after: int


@dataclass
class Element:
    tag: str
    wanted: bool
    in_article: bool
    first: int
    held: list[int]  # hashes of the blocks and elements in it


class Page:
    """The text blocks of one page, and the hashes of the elements that may belong to a template."""

    def __init__(self, html: str, host: str = ""):
        self.host = host
        self.blocks: list[Block] = []
        self.parts: list[Part] = []
        self.text: list[str] = []
        self.linked = True  # nothing but links since the last block
        self.open = [Element("", True, False, 0, [])]
        self.tags: Counter[str] = Counter()  # of the open elements
        at, in_link = 0, False
        while m := _TAG.search(html, at):
            self.add(html[at:m.start()], in_link)
            at = m.end()
            tag = (m[2] or "").lower()
            if m[1] is None or not tag:
                continue
            if tag in _RAW and not m[1]:
                if not m[3].endswith("/"):
                    close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                    at = close.end() if close else len(html)
            elif tag in _INLINE or tag == "button" and self.open[-1].tag in _LEAVES:
                if tag == "br":
                    self.text.append(" ")
                elif tag == "a":
                    in_link = not m[1]
                elif not m[1] and tag == "span" and _unwanted(tag, _attributes(m[3]), True):
                    self.start(tag, m[3])
                elif m[1] and self.open[-1].tag == tag:
                    self.end(tag)
            elif m[1]:
                self.end(tag)
            else:
                self.start(tag, m[3])
        self.add(html[at:], in_link)
        while len(self.open) > 1:
            self.end(self.open[-1].tag)
        self.flush()
        wanted = [i for i, b in enumerate(self.blocks) if b.wanted]
        inside = [i for i in wanted if self.blocks[i].in_article]
        size = lambda places: sum(len(self.blocks[i].text) for i in places)
        self.main = inside if 2 * size(inside) >= size(wanted) else wanted  # places of the blocks of the main text

    def add(self, text: str, in_link: bool) -> None:
        self.text.append(text)
        self.linked = self.linked and (in_link or not text.strip())

    def flush(self) -> None:
        text, linked = " ".join(unescape("".join(self.text)).split()), self.linked
        self.text, self.linked = [], True
        if text:
            around = self.open[-1]
            around.held.append(_hash(text))
            if linked and not around.in_article:
                self.parts.append(Part(_hash(f"{self.host} link {text}"), len(self.blocks), len(self.blocks) + 1))
            self.blocks.append(Block(text, around.wanted, around.in_article))

    def start(self, tag: str, attributes: str) -> None:
        self.flush()
        if self.open[-1].tag in _LEAVES and tag != "span":  # a paragraph or heading ends where the next block begins
            self.close()
        if tag in _VOID or attributes.endswith("/"):
            return
        around = self.open[-1]
        wanted = around.wanted and not _unwanted(tag, _attributes(attributes), around.in_article)
        in_article = around.in_article or wanted and tag in ("article", "main")
        self.open.append(Element(tag, wanted, in_article, len(self.blocks), []))
        self.tags[tag] += 1

    def end(self, tag: str) -> None:
        self.flush()
        while self.tags[tag] and self.close() != tag:
            pass

    def close(self) -> str:
        """Close the innermost element; its hash covers those of all it holds."""
        done = self.open.pop()
        self.tags[done.tag] -= 1
        if done.held:
            code = _hash(f"{self.host} {done.tag} {done.held}")
            self.open[-1].held.append(code)
            if done.tag in _CONTAINERS:
                self.parts.append(Part(code, done.first, len(self.blocks)))
        return done.tag

    def key(self) -> int:
        """Equal for pages of a host with the same main text, so that copies of an article are no evidence of a template."""
        return _hash("\n".join([self.host, *(self.blocks[i].text for i in self.main)]))


def any_between(places: list[int], first: int, after: int) -> bool:
    """Whether one of the sorted ``places`` lies from ``first`` up to, but not including, ``after``."""
    at = bisect_left(places, first)
    return at < len(places) and places[at] < after


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def site_templates(pages: DataFrame) -> DataFrame:
    """``page, templates``: for each page's key, the hashes of its elements that recur on at least 5 pages of its host with different texts."""
    def held(batches):
        for part in slices(batches, "html"):
            keys, codes = [], []
            for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                page = Page(html or "", host)
                found = {part.code for part in page.parts}
                keys += [page.key()] * len(found)
                codes += found
            yield pa.RecordBatch.from_pydict({"page": pa.array(keys, pa.int64()), "code": pa.array(codes, pa.int64())})

    holds = pages.select("host", "html").mapInArrow(held, "page long, code long")
    path = f"{work_dir(pages.sparkSession, 'pages')}/parts"
    holds.write.parquet(path)
    holds = pages.sparkSession.read.schema(holds.schema).parquet(path)
    often = holds.groupBy("code").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= LEAST_PAGES).select("code")
    return holds.join(often, "code").groupBy("page").agg(F.collect_set("code").alias("templates"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Pages with the columns ``url`` and ``html``, the latter replaced by ``text``, the main text.

    White space inside a block becomes one space and blocks are joined by one line feed.
    Null and empty pages, and those without an article's text, give an empty text.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")))
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    keyed = pages.select(host.alias("host"), "html", row.alias("row"))
    kinds = [pa.list_(pa.struct({"at": pa.int32(), "text": pa.string()})),
             pa.list_(pa.struct({"code": pa.int64(), "first": pa.int32(), "after": pa.int32()}))]

    def parse(batches):
        for part in slices(batches, "html"):
            found = [Page(html or "", host) for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist())]
            blocks = [[{"at": i, "text": page.blocks[i].text} for i in page.main] for page in found]
            parts = [[p._asdict() for p in page.parts if any_between(page.main, p.first, p.after)] for page in found]
            yield pa.RecordBatch.from_arrays([pa.array([page.key() for page in found], pa.int64()), part.column("row"),
                                              pa.array(blocks, kinds[0]), pa.array(parts, kinds[1])], names=["page", "row", "blocks", "parts"])

    added = (F.array().cast("array<struct<at:int,text:string>>").alias("blocks"),
             F.array().cast("array<struct<code:long,first:int,after:int>>").alias("parts"))
    parsed = keyed.mapInArrow(parse, keyed.select(F.lit(0).cast("long").alias("page"), "row", *added).schema)
    found = parsed.join(site_templates(keyed), "page", "left") \
        .withColumn("gone", F.filter("parts", lambda p: F.coalesce(F.array_contains("templates", p["code"]), F.lit(False))))
    left = F.filter("blocks", lambda b: ~F.exists("gone", lambda p: (p["first"] <= b["at"]) & (b["at"] < p["after"])))
    return found.select("row.*", F.array_join(F.transform(left, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text and that text's length."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
