"""Fingerprints and their links against a comparison of all pairs, on small made-up texts."""

import random
import re

import pytest
import xxhash

from eventlens.llm import fingerprints


def slow_fingerprint(text, size=3):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, most=2):
    """The smallest value that each value reaches, by comparing every pair."""
    label = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if bin(a ^ b).count("1") <= most and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def unsigned(x):
    return x % 2**64


def test_fingerprints_of_texts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "AT_ONCE", 7)
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["An", "É", "b c", "x\ty", "é", "1"]) for _ in range(n)) for n in range(40)]
    texts += ["", None, " \n", "One", "one two", "one\x1ctwo three"]
    assert [fingerprints.fingerprint(t) for t in texts] == [slow_fingerprint(t) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: unsigned(r.fingerprint) for r in fingerprints.add_fingerprints(rows).collect()}
    assert found == {i: slow_fingerprint(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("limit", [256, 2])
def test_links_match_all_pairs(spark, monkeypatch, limit):
    """Values around a few centres, so that many share a segment; short and long lists give the same links."""
    monkeypatch.setattr(fingerprints, "LIST_LIMIT", limit)
    rng = random.Random(5)
    prints = {0, 1, 3, 2**64 - 1, 2**63, 2**63 + 2**31}
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for _ in range(15)}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in sorted(prints)]
    edges = fingerprints.near_prints(spark.createDataFrame(signed, "fingerprint long").repartition(3)).collect()
    assert all(bin(unsigned(r.a) ^ unsigned(r.b)).count("1") in (1, 2) for r in edges)
    label = {p: p for p in prints}
    for r in edges:
        low, high = sorted((label[unsigned(r.a)], label[unsigned(r.b)]))
        label = {k: low if v == high else v for k, v in label.items()}
    assert label == groups(prints)


def test_documents(spark):
    """Copies, texts without words, rows without an id and repeated rows."""
    base = " ".join(f"word{i}" for i in range(300))
    texts = [(9, base), (4, base.upper()), (7, base + " more"), (3, ""), (2, None), (5, " "), (6, "quite another text"),
             (None, base), (None, "no id and no copy here"), (6, "quite another text")]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, fingerprint int, root int").repartition(3)
    found = fingerprints.similar_prints(rows).collect()
    label = groups({slow_fingerprint(t) for _, t in texts})
    least = {}
    for i, t in texts:
        key = label[slow_fingerprint(t)]
        least[key] = min(least.get(key, 99), i or 99)
    expected = [(i, slow_fingerprint(t), least[label[slow_fingerprint(t)]] % 99 or None) for i, t in texts]
    assert sorted(((r.doc_id, unsigned(r.fingerprint), r.component_id) for r in found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert fingerprints.similar_prints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
