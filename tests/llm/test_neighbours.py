"""Neighbour search against comparing everything."""

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import neighbours


def brute(rows, queries, k=5):
    ids = np.array([i for i, _ in rows])
    m = np.array([v for _, v in rows], np.float64)
    norm = np.sqrt((m ** 2).sum(1))
    out = {}
    for q in queries:
        c = (m * m[ids == q][0]).sum(1) / (norm * norm[ids == q][0])
        out[int(q)] = [(int(ids[j]), float(c[j])) for j in np.lexsort((ids, -c)) if ids[j] != q][:k]
    return out


def test_recall_on_stored_vectors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = neighbours.embedding_neighbours(spark, folder).collect()
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    right = brute(rows, {r.query_id for r in found})
    hits = sum((r.vec_id, round(r.score, 9)) in {(i, round(c, 9)) for i, c in right[r.query_id]} for r in found)
    assert len(found) == 5 * len([1 for i, _ in rows if i % 50 == 0])
    assert hits >= 0.95 * len(found)


def test_ties_and_odd_vectors(spark):
    same = [1.0, 2.0, 0.0]
    rows = [(i, same) for i in range(40)] + [(100, None), (101, [0.0, 0.0, 0.0]), (102, [1.0, None, 2.0]), (103, [float("nan"), 1.0, 1.0]),
                                             (104, [float("inf"), 1.0, 1.0]), (None, same), (3, same), (105, [1.0]), (110, [2.0, 2.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect()
    for q in range(0, 40, 5):
        assert [r.vec_id for r in found if r.query_id == q] == [i for i in range(7) if i != q][:5]
    assert {r.query_id for r in found} == set(range(0, 40, 5))
    assert neighbours.nearest_neighbours(table.where("false"), F.col("vec_id") % 5 == 0).count() == 0


def test_queries_together_find_what_each_finds_alone(monkeypatch):
    made = np.random.default_rng(3)
    vectors = made.standard_normal((20, 16))[made.integers(0, 20, 900)] + 0.1 * made.standard_normal((900, 16))
    vectors[:60] = vectors[0]  # copies
    vectors[60:90] = vectors[60] * np.arange(1, 31)[:, None]  # of one direction
    ids = made.permutation(5000)[:900]
    tree = neighbours.ProjectedTree(ids, vectors, 5)
    limit = neighbours.chi_square_limit(0.98)
    alone = [next(tree.nearest(ids[i:i + 1], vectors[i:i + 1], 5, limit)) for i in range(0, 900, 7)]
    assert list(tree.nearest(ids[::7], vectors[::7], 5, limit)) == alone
    monkeypatch.setattr(neighbours, "COSINES", 2000)  # a few queries at a time
    assert list(tree.nearest(ids[::7], vectors[::7], 5, limit)) == alone
    assert [i for _, i in alone[0]] == sorted(set(ids[:60].tolist()) - {ids[0]})[:5]
    few = neighbours.ProjectedTree(ids[:3], vectors[[0, 100, 200]], 5)
    assert [len(x) for x in few.nearest(ids[:4], vectors[[0, 100, 200, 300]], 5, limit)] == [2, 2, 2, 3]
