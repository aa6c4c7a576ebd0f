"""The shingle join against a comparison of all pairs, on small made-up texts."""

import random
import re

import pytest

from eventlens.llm import similar


def brute(rows, size=3, percent=90):
    """Components by comparing every pair."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc, _), k in zip(rows, label):
        if doc is not None:
            least[k] = min(doc, least.get(k, doc))
    return sorted(((doc, len(s), least.get(k) if s else doc) for (doc, _), s, k in zip(rows, sets, label)), key=str)


def made_up(seed, families=8, copies=9):
    """Invented texts: families whose members differ by a few words, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    texts = []
    common = [word() for _ in range(40)]
    for _ in range(families):
        base = [word() for _ in range(rng.randint(5, 150))] + common * rng.randint(0, 1)
        for _ in range(copies):
            new = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                new[rng.randrange(len(new))] = word()
            texts.append(" ".join(new))
    texts += ["", None, "One", "one", "one two", "ONE\ttwo ", "  \n", "a b c", "É b c", "é b c", texts[0].upper()]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows + [rows[0], rows[0], (None, texts[0]), (None, "alone here with no id"), (5, "same id other text")]


def result(spark, rows, schema="doc_id long, text string"):
    found = similar.similar_components(spark.createDataFrame(rows, schema).repartition(3))
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str)


@pytest.mark.parametrize("limits", [(4096, 1 << 21), (3, 200)])
def test_components_match_all_pairs(spark, monkeypatch, limits):
    monkeypatch.setattr(similar, "LIST_LIMIT", limits[0])
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", limits[1])
    rows = made_up(limits[0])
    assert result(spark, rows) == brute(rows)


def test_empty_table(spark):
    assert result(spark, []) == []


def test_other_columns_may_use_any_name(spark):
    rows = [(1, "a b c d", 5, 6), (2, "a b c d", 7, 8)]
    assert result(spark, rows, "doc_id long, text string, n int, root int") == [(1, 2, 1), (2, 2, 1)]


def test_one_document_of_each_component_stays(spark):
    rows = [r for r in made_up(7) if r[0] is not None and r[1]]
    docs = spark.createDataFrame([(i, t, str(i)) for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    left = similar.one_of_each(docs)
    assert left.columns == docs.columns
    found = similar.similar_components(docs).collect()
    expected = {r.component_id for r in found}
    assert {r.doc_id for r in left.collect()} == expected and left.count() == len({(r.root or r.row_key) for r in found})


def test_own_column_with_our_name_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d", 5), (2, "a b c d", 7), (3, "", 8)], "doc_id long, text string, row_key int")
    assert sorted(map(tuple, similar.one_of_each(docs).collect())) == [(1, "a b c d", 5), (3, "", 8)]
