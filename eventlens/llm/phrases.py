"""Benchmark passages in training texts, from a positional index of the texts' words.

The index keeps, for each text, the hashes of its words in order, so that every element is a
posting: a term, its document and its position.  The postings of the benchmark's own terms
are counted first.  Each phrase is then looked up by its rarest term: that term's postings,
shifted by its place in the phrase, say where the phrase would begin, and the postings at the
following positions confirm or refute it.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.spans import digest
from eventlens.session import work_dir
from eventlens.sources.tables import table_path

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
PHRASES_AT_ONCE = 50_000  # so many phrases, a few MB, are sent to all executors at a time


def terms(text: Column) -> Column:
    """Hashes of a text's words: runs of letters, digits and anything beyond ASCII, A-Z lower-cased."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.transform(F.regexp_extract_all(F.coalesce(lower, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of ``docs``: ``doc_id, text_key, terms``, one row per row."""
    index = docs.select("doc_id", F.xxhash64("text").alias("text_key"), terms(F.col("text")).alias("terms"))
    path = f"{work_dir(docs.sparkSession, 'phrases')}/index"
    index.write.parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


def item_phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All runs of ``window`` words in ``items`` (``item_id``, ``text``), with the items that hold each.

    An item of fewer words is one phrase; an item without words has none.
    """
    size = F.size("terms")
    starts = F.sequence(F.lit(1), F.greatest(size - window + 1, F.lit(1)))
    return items.select(F.col("item_id").cast("string"), terms(F.col("text")).alias("terms")).where(size > 0) \
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("terms", i, window))).alias("phrase")) \
        .groupBy("phrase").agg(F.collect_set("item_id").alias("items"))


def with_rarest(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with their rarest term in the index and its place in the phrase."""
    named = phrases.select("phrase", F.posexplode("phrase").alias("place", "term"))
    counts = index.select(F.explode("terms").alias("term")).join(F.broadcast(named.select("term").distinct()), "term").groupBy("term").count()
    rarest = named.join(counts, "term").groupBy("phrase").agg(
        F.count("*").alias("known"), F.min(F.struct("count", "place", "term")).alias("rarest"))
    # a phrase with a term that no text holds can't occur
    return phrases.join(rarest.where(F.col("known") == F.size("phrase")), "phrase").select("phrase", "items", "rarest.term", "rarest.place")


def occurrences(index: DataFrame, phrases: DataFrame, within: int = 0) -> DataFrame:
    """Where phrases occur: ``text_key, start, size, items``, with positions counted from 1.

    With ``within`` at 0 the phrase must occur word by word.  Otherwise its words may stand in
    any order, each at most ``within`` words from the phrase's rarest, and ``start`` and
    ``size`` tell the stretch that was looked at.  Copies of a text give the same rows again.
    """
    stored = phrases.select("phrase", "items", F.xxhash64("phrase").alias("code"))
    parts = math.ceil(stored.count() / PHRASES_AT_ONCE)
    found = None
    for part in range(max(parts, 1)):
        chosen = with_rarest(index, stored.where(F.pmod("code", F.lit(max(parts, 1))) == part))
        postings = index.select("text_key", "terms", F.posexplode("terms").alias("at", "term"))
        met = postings.join(F.broadcast(chosen), "term")
        if within:
            start = F.greatest(F.col("at") + 1 - within, F.lit(1))
            stretch = F.slice("terms", start, F.col("at") + 2 + within - start)
            met = met.where(F.size(F.array_except("phrase", stretch)) == 0).select("text_key", start.alias("start"), F.size(stretch).alias("size"), "items")
        else:
            start = F.col("at") - F.col("place") + 1
            met = met.where((start >= 1) & (F.slice("terms", F.greatest(start, F.lit(1)), F.size("phrase")) == F.col("phrase"))) \
                .select("text_key", start.alias("start"), F.size("phrase").alias("size"), "items")
        found = met if found is None else found.unionByName(met)
    return found


def hits_by_text(found: DataFrame) -> DataFrame:
    """Per text with an occurrence: ``text_key``, its words inside occurrences, and the items that occur."""
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1)))
    return found.groupBy("text_key").agg(F.collect_set(F.struct("start", "size")).alias("places"), F.collect_set("items").alias("items")) \
        .select("text_key", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_key, n_words, n_hit, items``.

    ``n_hit`` counts the words that lie in an occurrence of ``window`` consecutive words of an
    item, and ``items`` lists the ids of the items found.  Null texts have no words.
    """
    index = build_index(docs)
    hits = hits_by_text(occurrences(index, item_phrases(items, window)))
    return index.select("doc_id", "text_key", F.size("terms").cast("long").alias("n_words")).join(hits, "text_key", "left") \
        .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of ``items``."""
    hits = occurrences(build_index(docs), item_phrases(items)).select("text_key").distinct()
    return docs.join(hits, F.xxhash64(docs["text"]) == hits["text_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, those shared with benchmark passages, and which items it holds."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    return find_leaks(read("documents").select("doc_id", "text"), read("benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
