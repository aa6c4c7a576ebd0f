"""Boosted trees and document scores."""

import numpy as np
import pyarrow as pa

from eventlens.llm import quality


def test_trees_learn_a_rule():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 4)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = quality.grow_trees(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97


def test_odd_training_sets():
    empty = quality.grow_trees(np.zeros((0, 3), np.float32), np.zeros(0))
    assert empty.score(np.ones((2, 3), np.float32)).tolist() == [0.5, 0.5]
    same = quality.grow_trees(np.ones((5, 3), np.float32), np.ones(5))
    assert (same.score(np.ones((1, 3), np.float32)) > 0.5).all()
    assert np.isfinite(quality.text_statistics(pa.array([None, "", " ", "a", "é" * 10]))).all()


def test_held_out_documents(spark, data_root):
    found = quality.document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.98


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "fine text", 1.0), (1, "fine text", 1.0), (None, None, None), (2, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    for d, l in ((docs, labels), (docs, labels.where("false")), (docs.where("false"), labels)):
        scores = [r.score for r in quality.score_quality(d, quality.fit_quality(d, l)).collect()]
        assert len(scores) == d.count() and all(0 <= s <= 1 for s in scores)
