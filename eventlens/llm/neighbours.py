"""Approximate nearest neighbours by cosine, from stable projections in kd-trees.

Vectors are dealt into blocks.  Each block projects its vectors with a few Gaussian
directions and keeps the projections in a kd-tree.  A query meets the tree's leaves from the
nearest on and compares itself with their original vectors.  For a vector at distance d the
squared projected distance over d squared follows a chi-square distribution, so the search
stops once a vector nearer than the k-th found would have shown up by now with the wanted
confidence.  The best of all blocks are merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.tables import table_path

DIRECTIONS = 8
CONFIDENCE = 0.98
LEAF = 32
STEP = 4  # leaves that a query meets before it looks whether to go on
BLOCK = 8192
COSINES = 1 << 20  # cosines held at once


def chi_square_limit(confidence: float, freedom: int = DIRECTIONS) -> float:
    """The value that a chi-square variable of even ``freedom`` stays under with the given probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        beyond = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - beyond < confidence else (low, x)
    return high


class ProjectedTree:
    """A kd-tree over the projections of unit vectors, equal vectors kept once and leaf after leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        vectors, group = np.unique(vectors[order], axis=0, return_inverse=True)
        group = group.ravel()
        by = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[by], np.arange(len(vectors) + 1))
        units = vectors / np.sqrt((vectors ** 2).sum(1))[:, None]
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
        points = units @ self.directions
        leaves: list[np.ndarray] = []
        todo = [np.arange(len(vectors))]
        while todo:
            part = todo.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            widest = np.ptp(points[part], axis=0).argmax()
            part = part[points[part, widest].argsort(kind="stable")]
            todo += [part[:len(part) // 2], part[len(part) // 2:]]
        self.low = np.array([points[x].min(0) for x in leaves])
        self.high = np.array([points[x].max(0) for x in leaves])
        self.sizes = np.array([len(x) for x in leaves])
        self.ends = self.sizes.cumsum()
        places = np.concatenate(leaves)
        self.vectors, self.units = vectors[places], units[places]
        # of equal vectors only the k + 1 smallest ids can be among the k nearest of another one
        self.ids = [ids[order][by[starts[x]:min(starts[x + 1], starts[x] + k + 1)]] for x in places]

    def nearest(self, own: np.ndarray, queries: np.ndarray, k: int, limit: float) -> Iterator[list[tuple[float, int]]]:
        """For each query up to ``k`` pairs of cosine and id, best first, none with the query's ``own`` id."""
        most = max(1, COSINES // len(self.units))
        for at in range(0, len(queries), most):
            yield from self._nearest(own[at:at + most], queries[at:at + most], k, limit)

    def _nearest(self, own: np.ndarray, queries: np.ndarray, k: int, limit: float) -> Iterator[list[tuple[float, int]]]:
        lengths = np.sqrt((queries ** 2).sum(1))
        units = queries / lengths[:, None]
        points = (units @ self.directions)[:, None]
        gaps = ((np.maximum(self.low - points, 0) + np.maximum(points - self.high, 0)) ** 2).sum(2)
        order = gaps.argsort(axis=1, kind="stable")
        gaps = np.take_along_axis(gaps, order, 1)
        cosines = np.full((len(queries), len(self.units)), -math.inf)
        tops = np.full((*gaps.shape, k + 1), -math.inf)  # of each leaf; one more than k, as the query itself may be among them

        def compare(first: int, ends: np.ndarray) -> None:
            """Compare each query with its leaves from the ``first`` to its end in ``ends``, a leaf with all its queries at once."""
            wanted = np.zeros(gaps.shape, bool)
            ranks = np.arange(gaps.shape[1])
            np.put_along_axis(wanted, order, (ranks >= first) & (ranks < ends[:, None]), 1)
            for leaf in np.flatnonzero(wanted.any(0)):
                who, end, size = np.flatnonzero(wanted[:, leaf]), self.ends[leaf], self.sizes[leaf]
                found = units[who] @ self.units[end - size:end].T
                cosines[who, end - size:end] = found
                n = min(k + 1, size)
                tops[who, leaf, :n] = np.partition(found, size - n, axis=1)[:, size - n:]

        best, kth = np.full((len(queries), k + 1), -math.inf), np.full(len(queries), math.inf)
        seen = np.zeros(gaps.shape, bool)
        going = np.arange(len(queries))
        for step in range(0, gaps.shape[1], STEP):
            going = going[gaps[going, step] < limit * kth[going]]
            if not len(going):
                break
            if step == 0:
                compare(0, np.full(len(queries), STEP))
            elif step == STEP:  # the distances known by now bound the leaves that can still be reached
                within = (gaps < limit * kth[:, None]).sum(1)
                compare(STEP, -(-within // STEP) * STEP)
            leaves = order[going, step:step + STEP]
            seen[going[:, None], leaves] = True
            new = np.concatenate([best[going], tops[going[:, None], leaves].reshape(len(going), -1)], axis=1)
            best[going] = np.partition(new, -k - 1, axis=1)[:, -k - 1:]
            kth[going] = np.maximum(2 - 2 * best[going].min(1), 1e-12)
        close = (cosines >= best.min(1)[:, None] - 1e-9) & np.repeat(seen, self.sizes, axis=1)
        for me, query, length, near in zip(own.tolist(), queries, lengths, close):
            near = np.flatnonzero(near)
            exact = (self.vectors[near] * query).sum(1) / (np.sqrt((self.vectors[near] ** 2).sum(1)) * length)
            found = sorted((-c, i) for c, s in zip(exact.tolist(), near) for i in self.ids[s].tolist() if i != me)
            yield [(-c, i) for c, i in found[:k]]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id``, ``embedding``) for each row that ``queries`` selects.

    Returns ``query_id, rank, vec_id, score``: nearest first by cosine, ties to the smaller
    id, fewer than ``k`` where there are no more.  Rows without an id, and null or zero
    vectors and those with null or non-finite components, take no part.  Rows that repeat an
    id count once, with their smallest vector.  Only vectors of equal length are compared.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) \
        .where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("width", F.size("embedding"))
    asked = rows.where(queries)
    sizes = rows.agg(F.count("*"), F.count(F.when(queries, 1))).first()
    blocks, parts = (max(1, math.ceil(n / BLOCK)) for n in sizes)
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = rows.select("*", deal(blocks, 1).alias("block"), every(parts).alias("part"))
    asked = asked.select("*", every(blocks).alias("block"), deal(parts, 2).alias("part"))
    limit = chi_square_limit(confidence)

    def search(base: pa.Table, asked: pa.Table) -> pa.Table:
        matrix = lambda t: pc.list_flatten(t.column("embedding")).to_numpy().astype(np.float64).reshape(t.num_rows, -1)
        out = []
        if base.num_rows and asked.num_rows:
            tree = ProjectedTree(base.column("vec_id").to_numpy(), matrix(base), k)
            own = asked.column("vec_id").to_numpy()
            for query, found in zip(own.tolist(), tree.nearest(own, matrix(asked), k, limit)):
                out += [(query, i, c) for c, i in found]
        names, kinds = ("query_id", "vec_id", "score"), (pa.int64(), pa.int64(), pa.float64())
        return pa.table({n: pa.array([x[i] for x in out], t) for i, (n, t) in enumerate(zip(names, kinds))})

    keys = ("width", "block", "part")
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_neighbours(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 50 == 0)
