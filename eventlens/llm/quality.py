"""Quality scores for documents from gradient-boosted trees over text statistics.

Statistics of the whole text (shares of kinds of characters, word lengths, repetition) are
computed with array operations.  Trees are grown on binned statistics by histograms of
gradients, all to the same depth, and kept as flat arrays, so that a batch of documents walks
every tree with a few vectorised look-ups.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.batches import add_columns, mix, utf8, word_hashes
from eventlens.sources.tables import table_path

MOST_LABELS = 20_000
THRESHOLD = 0.7

_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,;:", "!?", "'\"()-", "#$%&*+/<=>@[\\]^_`{|}~")
_KIND = np.full(256, len(_KINDS), np.int64)
for _k, _letters in enumerate(_KINDS):
    _KIND[list(_letters.encode())] = _k


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; a text without bytes has zeros throughout."""
    data, offsets = utf8(texts)
    rows, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(rows), size)
    kinds = np.bincount(row * (len(_KINDS) + 1) + _KIND[data], minlength=rows * (len(_KINDS) + 1)).reshape(rows, -1)
    words, first = word_hashes(texts)
    count = np.diff(first)
    owner = np.repeat(np.arange(rows), count)

    def distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, owner))
        h, o = hashes[order], owner[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
        return np.bincount(o[new], minlength=rows)

    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    inside = owner[:-1] == owner[1:]
    share = lambda a, b: a / np.maximum(b, 1)
    return np.column_stack([
        share(kinds, size[:, None]), np.log1p(size), np.log1p(count), share(size, count), share(distinct(words, owner), count),
        share(distinct(pairs[inside], owner[:-1][inside]), count), share(kinds[:, 4], count), share(kinds[:, 5], count),
    ]).astype(np.float32)


class Trees(NamedTuple):
    """Full binary trees of one depth: node ``i`` leads to ``2i+1``, or to ``2i+2`` above its threshold."""
    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, inner = np.full(len(x), self.start), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
               least: int = 8, ridge: float = 1.0) -> Trees:
    """Boost trees on rows ``x`` with labels ``y`` of 0 or 1. Without rows, every score is 0.5."""
    inner, (rows, width) = 2 ** depth - 1, x.shape
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, inner + 1))
    if not rows:
        return Trees(0.0, feature, threshold, leaf)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
    flat = binned + np.arange(width) * bins
    start = float(np.log((y.sum() + 1) / (rows - y.sum() + 1)))
    total = np.full(rows, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = y - p, p * (1 - p), np.zeros(rows, np.int64)
        for level in range(depth):
            base, many = 2 ** level - 1, 2 ** level
            cell = (((node - base) * width * bins)[:, None] + flat).ravel()
            sums = [np.bincount(cell, np.repeat(w, width), many * width * bins).reshape(many, width, bins)
                    for w in (slope, bend, np.ones(rows))]
            left = [s.cumsum(2) for s in sums]
            right = [s[:, :, -1:] - s for s in left]
            gain = left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (right[1] + ridge)
            gain -= (left[0] + right[0]) ** 2 / (left[1] + right[1] + ridge)
            gain[(left[2] < least) | (right[2] < least)] = 0
            best = gain.reshape(many, -1).argmax(1)
            cut = np.full(many, bins)
            for k in np.flatnonzero(gain.reshape(many, -1).max(1) > 1e-9):
                f, b = divmod(int(best[k]), bins)
                feature[t, base + k], threshold[t, base + k], cut[k] = f, edges[f][b], b
            here = node - base
            node = 2 * node + 1 + (binned[np.arange(rows), feature[t, node]] > cut[here])
        ends = node - inner
        leaf[t] = rate * np.bincount(ends, slope, inner + 1) / (np.bincount(ends, bend, inner + 1) + ridge)
        total += leaf[t][ends]
    return Trees(start, feature, threshold, leaf)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> Trees:
    """Grow trees from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    At most ``most`` labelled documents are used, those whose ids have the smallest hashes.
    Rows with a null id or label teach nothing.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    wanted = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    known = add_columns(docs.select("doc_id", "text"), "text", "found array<float>", _as_lists).drop("text")
    rows = known.join(wanted, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "found").limit(most).toPandas()
    width = text_statistics(pa.array(["a"])).shape[1]
    return grow_trees(np.array(rows["found"].tolist(), np.float32).reshape(-1, width), rows["quality"].to_numpy(np.float64))


def _as_lists(texts: pa.Array) -> list[pa.Array]:
    found = text_statistics(texts)
    return [pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))]


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Add ``score``, the probability that a document with this ``text`` is labelled 1. Null counts as empty."""
    return add_columns(docs, "text", "score double", lambda texts: [pa.array(trees.score(text_statistics(texts)))])


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels are kept from training: a quarter of all ids; never a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, from labels outside the held-out quarter."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
