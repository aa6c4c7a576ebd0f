"""Keyed aggregates on literal rows."""

from pyspark.sql import functions as F

from eventlens.operators.aggregates import (
    above, collect_sorted, count_by_key, merge_arrays, merge_partial_counts, span_by_key, span_of_array,
)
from eventlens.sources.corpus import read_text_files


def test_count_rows(spark):
    assert spark.createDataFrame([(1,), (1,), (1,)], "x int").count() == 3


def test_collect_merge_and_span(spark):
    a = spark.createDataFrame([(1, 10), (2, 20), (1, 30), (1, 40), (2, 50)], "k int, v long")
    b = spark.createDataFrame([(k, v * 10) for k, v in [(1, 10), (2, 20), (1, 30), (1, 40), (2, 50)]] + [(3, 7)],
                              "k int, v long")
    arrays = merge_arrays(collect_sorted(a, "k", "v", "vs"), collect_sorted(b, "k", "v", "vs"), "k", "vs")
    got = {r.k: r.span for r in arrays.select("k", span_of_array("vs").alias("span")).collect()}
    assert got == {1: 390, 2: 480, 3: 0}
    direct = {r.k: r.span for r in span_by_key(a.unionByName(b), "k", "v").collect()}
    assert direct == got


def test_collect_sorted_keeps_repeats_of_a_hot_key(spark):
    rows = [(1, i % 97) for i in range(5000)] + [(2, 5), (2, 5)]
    got = {r.k: r.vs for r in collect_sorted(spark.createDataFrame(rows, "k int, v long"), "k", "v", "vs").collect()}
    assert got[1] == sorted(i % 97 for i in range(5000))
    assert got[2] == [5, 5]


def test_counts_merge_and_threshold(spark):
    words = spark.createDataFrame([(w, k) for k in range(3) for w in ["a"] * 3 + ["b"] * 2], "word string, w int")
    per_window = count_by_key(words, "w", "word")
    totals = above(merge_partial_counts(per_window, "word"), "n", 6)
    assert [tuple(r) for r in totals.collect()] == [("a", 9)]


def test_sort_by_key(spark):
    df = spark.createDataFrame([("c", 1), ("c", 2), ("b", 3), ("a", 4)], "k string, v int")
    assert [r.k for r in df.orderBy("k").collect()] == ["a", "b", "c", "c"]


def test_read_text_files(spark, tmp_path):
    # made-up text for the test
    (tmp_path / "a.txt").write_text("one two\r\nthree\n\nfour", encoding="utf-8")
    df = read_text_files(spark, str(tmp_path / "a.txt"))
    assert sorted(r.value for r in df.collect()) == ["", "four", "one two", "three"]
    assert df.select(F.col("path").endswith("a.txt")).first()[0]
