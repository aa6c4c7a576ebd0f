"""Token counts after edits against encoding the whole text again."""

import random

from eventlens.llm import counts


def test_random_edits(monkeypatch):
    monkeypatch.setattr(counts, "LEAF", 12)
    ranks, rng = counts.rank_file(), random.Random(4)
    whole = lambda text: len(counts.encoding(ranks).encode_ordinary(text))
    pick = lambda n: "".join(rng.choice(["a", "the", " ", " ", "\n", "é", "12", "'s", "!", "  word", "日本"]) for _ in range(n))
    for _ in range(60):
        counter, text = counts.Counter(ranks), pick(rng.randint(0, 80))
        tree = counts.TokenTree.over(counter.leaves(text))
        assert tree.tokens[1] == whole(text)
        for _ in range(25):
            start = rng.randint(0, len(text) + 2)
            text, tree = counter.edit(text, tree, start, start + rng.randint(0, 9), pick(rng.randint(0, 9)))
            assert (tree.chars[1], tree.tokens[1]) == (len(text), whole(text)), text


def test_table(spark):
    ranks = counts.rank_file()
    long = "some words go on " * 3000
    rows = [(1, long, [(20000, 20004, "new")]), (2, None, None), (2, None, [(None, None, "x y")]), (3, "", [(5, 2, None)]), (None, "abc", [])]
    docs = spark.createDataFrame([(i, t, e, 0) for i, t, e in rows], "doc_id long, text string, edits array<struct<start:int,end:int,new:string>>, n_tokens int")
    found = counts.apply_edits(counts.count_tokens(docs, ranks), ranks).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_tokens == len(counts.encoding(ranks).encode_ordinary(r.text or ""))
    assert next(r for r in found if r.doc_id == 1).n_encoded < 3 * counts.LEAF
    assert counts.apply_edits(counts.count_tokens(docs.where("false"), ranks), ranks).count() == 0
