"""Personal data against Python's regular expressions; all addresses and numbers are made up for the test."""

import collections
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.llm import private

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}[kind]():
                out.append((kind, m.start(), m.end()))
    return out


TEXTS = ["", None, "é🙂 a.b@c.de, x@y x@y.z_q@r.st a@b.c@d.ef", "1.2.3.4.5.6.7.8 300.1.1.1 1.1.1.01 0000.1.2.255",
         "4111 1111 1111 1111 and 4111-1111-1111-1112 5500000000000004 1 -2", "+49 (30) 1234-567. +1 2 +123456789012345678 +1 5555555 5",
         "1 " * 9000, "a" * 50000, "+" + "(" * 20000, "a@b.c " * 700, "x@a." + "b." * 9000]


def test_spans_match_patterns(spark, data_root):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(8)
    for r in table.select("i", private.personal_data(F.coalesce("text", F.lit(""))).alias("found")).collect():
        assert [(m.kind, m.start, m.end) for m in r.found] == brute(texts[r.i]), texts[r.i][:200]


@pytest.fixture(scope="module")
def docs(spark):
    places = ["met at the harbour on monday", "was seen near an old bridge", "asked for a new lamp today", "sold us three boats then"]
    rows = [(i, f"The nickname zorblax {p}, write to zed@mail.example now") for i, p in enumerate(places)]
    rows += [(10 + i, f"The people {p}") for i, p in enumerate(places * 3)]
    rows += [(30, "copied snorfle text ann@mail.example")] * 6 + [(None, None), (31, "")]
    return spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, terms string, n_chars long")


def test_disclosing_words(docs):
    found = private.find_private(docs).collect()
    assert len(found) == docs.count()
    words = {t.value for r in found for t in r.terms}
    assert "zorblax" in words and not words & {"The", "people", "snorfle", "copied", "harbour"}


def test_removal(docs):
    clean = private.remove_private(docs)
    assert clean.columns == docs.columns
    texts = [r.text for r in clean.collect()]
    assert sum(t == "copied snorfle text [email]" for t in texts) == 6 and texts.count(None) == 1
    assert not any("@" in (t or "") or "zorblax" in (t or "") for t in texts)
    assert private.remove_private(docs.where("false")).count() == 0


def test_disclosing_words_go_everywhere(spark):
    far = "and so the long day went on without any news of it " * 4
    rows = [f"Quibbert {p} {far} zed@mail.example" for p in ("sang", "slept", "swam", "sat")]
    rows = [f"{t} {i} times" for i, t in enumerate(rows)] + ["Only quibbert was there"] + [f"{far} {i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in private.remove_private(docs).collect()}
    assert texts[4] == "Only [term] was there" and texts[0].startswith("[term] sang and so") and texts[5] == rows[5]


def test_many_disclosing_words(docs, monkeypatch):
    few = sorted(map(str, private.find_private(docs).collect()))
    monkeypatch.setattr(private, "MOST_SENT", 0)
    assert sorted(map(str, private.find_private(docs).collect())) == few


def slow_telling_words(texts):
    """The disclosing words by counting every word with every entity."""
    key = lambda x: (lambda h: h - 2**64 if h >= 2**63 else h)(xxhash.xxh64_intdigest(x.encode(), 42))
    words = lambda t: {w.lower() for w in re.findall(r"\w{3,}", t)}
    with_word = collections.Counter(w for t in texts for w in words(t))
    with_entity, both, contexts = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for text in texts:
        found, free = brute(text), text
        for _, start, end in found:
            free = free[:start] + " " * (end - start) + free[end:]
        around = collections.defaultdict(dict)
        for kind, start, end in found:
            at = max(start - private.NEAR, 0)
            context = text[at:end + private.NEAR]
            around[kind, text[start:end].lower()][key(context)] = words(free[at:end + private.NEAR])
        for entity, places in around.items():
            with_entity[entity] += 1
            for w in words(free):
                both[entity, w] += 1
                contexts[entity, w] |= {min(places)} | {c for c, near in places.items() if w in near}
    told = lambda e, w: math.log(min(both[e, w], with_word[w]) * len(texts) / with_entity[e] / with_word[w]) >= 0.8 * math.log(len(texts) / with_entity[e]) > 0
    return {w for (e, w), c in contexts.items() if len(c) >= 3 and told(e, w)}


def test_disclosing_words_match_a_full_count(spark):
    """Made-up texts in which some names go with an address more or less often, near to it or far away."""
    rng = random.Random(8)
    common, texts = [f"word{i}" for i in range(60)], []
    for i in range(400):
        words = rng.choices(common, k=rng.randint(5, 60))
        for person in rng.sample(range(12), rng.randint(0, 2)):
            for _ in range(rng.choice([1, 1, 1, 3])):
                words.insert(rng.randrange(len(words)), f"p{person}@mail.example")
            words += [f"name{person}x{k}" for k in range(4) if rng.random() < 0.3 + 0.2 * k]
        words += [f"name{rng.randrange(12)}x{k}" for k in (2, 3) for _ in range(k) if rng.random() < 0.5]
        rng.shuffle(words)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {t.value for r in private.find_private(docs).collect() for t in r.terms}
    expected = slow_telling_words(texts)
    assert found == expected and 5 < len(expected) < 48


def test_only_the_words_asked_for_are_looked_up(spark):
    texts = ["Abc abcd ABC, abc_d (abc) é🙂abc 𠮷abc abc𠮷 1abc abc", "İstanbul istanbul İSTANBUL", "a b ab", "", "abcd " * 700 + "abc"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    asked = lambda w: F.lower(w).isin("abc", "abcd", "straße", F.lower(F.lit("İstanbul")))
    words = F.array_distinct(F.filter(F.regexp_extract_all("text", F.lit(private.WORD), F.lit(0)), asked))
    looked_up = table.withColumn("pattern", private._any_of(words))
    rows = looked_up.select("pattern", private.matches(F.col("text"), F.col("pattern")).alias("found"),
                            F.filter(private.matches(F.col("text"), private.WORD), lambda m: asked(m["value"])).alias("right")).collect()
    assert [r.found for r in rows] == [r.right for r in rows]
    assert [len(r.found) for r in rows] == [6, 2, 0, 0, 701] and [r.pattern is None for r in rows] == [False, False, True, True, False]
