"""Near copies by SimHash: 64-bit fingerprints linked when they differ in a few bits.

A fingerprint is cut into segments.  Two fingerprints that differ in few bits must agree, up
to fewer bits still, in at least one segment.  Every segment therefore has its own table of
fingerprints by segment value.  A fingerprint enumerates the segment values within that small
distance of its own, fetches the fingerprints stored under them and keeps those whose complete
distance is small enough.

Only distinct fingerprints are compared, so copies cost nothing.  A segment value that many
fingerprints share is not compared pair by pair: the fingerprints around it are tabled once
more, by whole fingerprints half the distance away, where those that link meet in small lists.
No link is lost either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.batches import add_columns
from eventlens.operators.graph import components
from eventlens.session import work_dir
from eventlens.sources.tables import table_path

BITS = 64
SEGMENT_BITS = 32
MOST_BITS = 2  # differing bits up to which fingerprints link
SEED = 42
LIST_LIMIT = 256  # fingerprints under one segment value, up to which they are compared one by one
AT_ONCE = 1 << 15  # shingles of a long text that are hashed at a time


def fingerprint(text: str | None, size: int = 3) -> int:
    """The SimHash of a text's shingles of ``size`` words, repeats included, as an unsigned integer.

    Words are split at ASCII white space and A-Z is lower-cased.  A bit is set if more than half
    of the shingles' hashes have it.  A text with fewer words is one shingle; one without words,
    or null, has the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(len(words) - size + 1, 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, AT_ONCE):
        part = words[at:at + AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (a long with the 64 bits) computed from ``text``."""
    def make(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t.as_py(), size) for t in texts], np.uint64)
        return [pa.array(found.view(np.int64))]

    return add_columns(docs, "text", "fingerprint long", make)


def _balls(bits: int, radius: int) -> list[int]:
    """All masks of at most ``radius`` bits among ``bits``."""
    return [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]


def _masks(radius: int, low: int, bits: int) -> Column:
    """The masks of a segment that begins at bit ``low``, as an array of longs."""
    return F.array(*(F.lit(int(np.uint64(m << low).astype(np.int64))) for m in _balls(bits, radius)))


def _segment(value: Column, number: int) -> Column:
    """Segment ``number`` of a fingerprint, with all other bits zero."""
    mask = ((1 << SEGMENT_BITS) - 1) << (number * SEGMENT_BITS)
    return value.bitwiseAND(F.lit(int(np.uint64(mask).astype(np.int64))))


def _tabled(prints: DataFrame) -> DataFrame:
    """The segment tables: each fingerprint under each of its segment values."""
    rows = [F.struct(F.lit(s).alias("segment"), _segment(F.col("fingerprint"), s).alias("value")) for s in range(BITS // SEGMENT_BITS)]
    return prints.select("fingerprint", F.explode(F.array(*rows)).alias("e")).select("e.*", "fingerprint")


def _around(rows: DataFrame, most: int) -> DataFrame:
    """Rows of ``segment, value`` with every value near enough in that segment, as ``near``.

    With m segments, two fingerprints at distance ``most`` agree up to ``most // m`` bits in one
    of the first ``most % m + 1`` segments, or up to one bit less in one of the others.
    """
    count = BITS // SEGMENT_BITS
    kept = None
    for s in range(count):
        radius = most // count - (s > most % count)
        if radius >= 0:
            found = rows.where(F.col("segment") == s).withColumn("mask", F.explode(_masks(radius, s * SEGMENT_BITS, SEGMENT_BITS)))
            found = found.withColumn("near", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask")
            kept = found if kept is None else kept.unionByName(found)
    return kept


def near_prints(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``fingerprint`` values at most ``most`` bits apart.

    Every pair of values that link is connected, directly or through others that link.
    """
    spark = prints.sparkSession
    folder = work_dir(spark, "fingerprints")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    table = _tabled(prints)
    long = stored(table.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") > LIST_LIMIT).select("segment", "value"), "long")
    short = table.join(long, ["segment", "value"], "left_anti")
    probes = _around(table, most).select("segment", F.col("near").alias("value"), F.col("fingerprint").alias("other"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = short.join(probes, ["segment", "value"]).where((F.col("fingerprint") != F.col("other")) & (apart <= most)) \
        .select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))

    # all that would look up a long list, its own members included
    crowd = table.join(_around(long, most).select("segment", F.col("near").alias("value")).distinct(), ["segment", "value"], "left_semi") \
        .select("fingerprint").distinct()
    half = _masks(most // 2, 0, BITS)
    met = crowd.select("fingerprint", F.explode(F.transform(half, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("middle"))
    return pairs.unionByName(met.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))
                             .select("a", F.explode("all").alias("b")).where("a != b"))


def similar_prints(docs: DataFrame, size: int = 3, most: int = MOST_BITS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at most ``most``
    (an even number of) bits apart.  Texts without words have the fingerprint zero and link like any
    other.  Rows without a ``doc_id`` take part and get the component's smallest id, or null if
    no member has one.  Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    made = add_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), size).select("doc_id", "fingerprint")
    path = f"{work_dir(spark, 'fingerprints')}/rows"
    made.write.parquet(path)
    rows = spark.read.schema(made.schema).parquet(path)
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(near_prints(prints.select("fingerprint"), most))
    named = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = named.join(least, "root").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and the smallest id that near fingerprints reach."""
    found = similar_prints(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
