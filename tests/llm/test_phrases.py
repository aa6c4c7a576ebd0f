"""Benchmark passages against a plain search, on stored and made-up texts."""

import random
import re

from pyspark.sql import functions as F

from eventlens.llm import phrases


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window=10):
    known = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - window + 1, 1)) if w else ():
            known.setdefault(tuple(w[i:i + window]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in known}:
            for i in range(len(w) - size + 1):
                if (k := tuple(w[i:i + size])) in known:
                    hit |= set(range(i, i + size))
                    found |= known[k]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def check(spark, docs, items):
    found = phrases.find_leaks(spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, term int").repartition(3),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str) == brute(docs, items)


def test_stored_texts(spark, data_root):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").collect()]
    check(spark, read("documents", "doc_id"), read("benchmark", "item_id"))


def test_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES_AT_ONCE", 20)
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["a", "b", "É", "é", "C3", "the"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([12, 30, 11, 3, 1, 25])] + [(7, ""), (8, None), (9, "zzz qqq"), (1, "b b b b")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)] + [(50, items[0][1] + "! " + items[1][1].upper()), (51, None), (None, items[2][1])]
    check(spark, docs + docs[:3], items)
    check(spark, [], items)
    check(spark, docs, [])


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "one two x three"), (2, "three two one"), (3, "one x x x x two three")], "doc_id long, text string")
    index = phrases.build_index(docs)
    asked = phrases.item_phrases(spark.createDataFrame([(5, "one two three")], "item_id long, text string"))
    keys = {r.text_key: r.doc_id for r in index.collect()}
    near = {keys[r.text_key] for r in phrases.occurrences(index, asked, within=3).collect()}
    assert near == {1, 2}


def test_removal(spark):
    leak = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, leak), (1, leak), (2, "clean"), (2, "clean"), (3, None)], "doc_id long, text string")
    left = phrases.without_leaks(docs, spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 2, 3]
