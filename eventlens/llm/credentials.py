"""Secrets in texts: known forms by pattern, and random-looking strings by character statistics.

Two Markov models give the probability of each character after the one before it, one for
random strings and one for ordinary words and identifiers.  Both are trained from labelled
samples.  A long token whose log-likelihood ratio favours the random model is reported as a
secret of kind ``random``.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.spans import digest, listed, matches, number_of, of_kind
from eventlens.sources.tables import table_path

KINDS = ("assign", "access", "hex")
# The same matches as with plain quantifiers: both runs end where their class ends.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

LEAST_RATIO = 0.5  # mean log-likelihood ratio per character, in nats
SMOOTHING = 0.5
LETTERS = 96  # printable ASCII, counted from the space


def known_secrets(text: Column) -> Column:
    """Structs of kind, start, end and value for secrets of known form, by start and then by kind."""
    found = F.concat(
        of_kind(F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_replace(m["value"], VALUE, "")) >= 6), "assign"),
        of_kind(F.when(F.contains(text, F.lit("AKIA")), matches(text, ACCESS)).otherwise(F.array()), "access"),
        of_kind(matches(text, HEX), "hex"))
    return in_order(found)


def in_order(found: Column) -> Column:
    rank = lambda m: F.array_position(F.array(*map(F.lit, (*KINDS, "random"))), m["kind"])
    keyed = F.transform(found, lambda m: F.struct(m["start"].alias("at"), rank(m).alias("rank"), m.alias("m")))
    return F.transform(F.array_sort(keyed), lambda k: k["m"])


def train_ratios(samples: DataFrame) -> bytes:
    """A table of log-likelihood ratios from ``samples`` (``value``, and ``secret``, true or false).

    Equal samples are counted first, so that the characters of each are read once.

    Byte ``96 * a + b`` tells how much more likely character ``b`` follows ``a`` in a secret
    than in an ordinary word, in steps of 1/16 nat around 64.  Characters count from the
    space; others than printable ASCII count as the last.
    """
    place = F.expr("transform(sequence(1, length(value)), i -> least(greatest(ascii(substr(value, i, 1)) - 32, 0), 95))")
    values = samples.where("length(value) > 1 and secret is not null").groupBy("secret", "value").agg(F.count("*").alias("n"))
    pairs = values.select("secret", "n", place.alias("c")) \
        .select("secret", "n", F.explode(F.expr("transform(sequence(2, size(c)), i -> 96 * c[i - 2] + c[i - 1])")).alias("pair"))
    # at most 2 x 9,216 rows
    counts = {(r.secret, r.pair): r.n for r in pairs.groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect()}
    before = {(s, a): sum(counts.get((s, LETTERS * a + b), 0) for b in range(LETTERS)) for s in (True, False) for a in range(LETTERS)}
    share = lambda s, pair: (counts.get((s, pair), 0) + SMOOTHING) / (before[s, pair // LETTERS] + SMOOTHING * LETTERS)
    steps = (round(64 + 16 * math.log(share(True, p) / share(False, p))) for p in range(LETTERS * LETTERS))
    return bytes(min(max(s, 1), 127) for s in steps)


def mean_ratio(value: Column, ratios: bytes) -> Column:
    """The mean log-likelihood ratio of a token's character pairs; above 0 it looks random."""
    table = F.lit(bytearray(ratios))

    def add(total: Column, i: Column) -> Column:
        pair = LETTERS * (F.ascii(F.substr(value, i, F.lit(1))) - 32) + F.ascii(F.substr(value, i + 1, F.lit(1))) - 32
        return total + F.ascii(F.substr(table, pair + 1, F.lit(1)).cast("string")) - 64

    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0), add) / (16.0 * (F.length(value) - 1))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Secrets of known form, labelled true, and words of six letters or more, labelled false, from all texts."""
    secrets = F.transform(known_secrets(F.col("text")), lambda m: F.struct(F.regexp_replace(m["value"], VALUE, "").alias("value"), F.lit(True).alias("secret")))
    words = F.transform(F.regexp_extract_all("text", F.lit(r"(?<![\w+/=-])[A-Za-z]+(?:[_-][A-Za-z]+)*+(?![\w+/=-])"), F.lit(0)),
                        lambda w: F.struct(w.alias("value"), F.lit(False).alias("secret")))
    return docs.select(F.explode(F.concat(secrets, F.filter(words, lambda w: F.length(w["value"]) >= 6))).alias("s")).select("s.*")


def find_secrets(docs: DataFrame, ratios: bytes) -> DataFrame:
    """Add ``base`` and ``secrets`` to documents with a column ``text``; null counts as empty.

    ``base`` holds the secrets of known form, ``secrets`` these and random-looking tokens
    outside of them, as structs of kind, start, end and value, by start.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("base", known_secrets(text))
    free = F.filter(matches(text, TOKEN), lambda t: ~F.exists("base", lambda m: (m["start"] < t["end"]) & (t["start"] < m["end"]))
                    & t["value"].rlike("[0-9]") & t["value"].rlike("[A-Za-z]"))
    random = F.filter(free, lambda t: mean_ratio(t["value"], ratios) >= LEAST_RATIO)
    return found.withColumn("secrets", in_order(F.concat("base", of_kind(random, "random"))))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's numbers and spans of secrets, random-looking tokens among the spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_secrets(docs, train_ratios(labelled_samples(docs))).select("doc_id", "base", "secrets")
    return found.select("doc_id", *(number_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS),
                        digest(listed(F.col("base"))).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
