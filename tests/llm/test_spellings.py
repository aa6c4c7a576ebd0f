"""Spelling groups against a comparison of all pairs, on small made-up vocabularies."""

import random

import pytest

from eventlens.llm import spellings


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def brute(counts):
    near = {w: [o for o in counts if one_apart(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(rows, key=str)


@pytest.mark.parametrize("letters,seed", [("ab", 1), ("abcdeé", 2), ("aaab", 3)])
def test_groups_match_all_pairs(spark, letters, seed):
    """Few letters give words that repeat a bigram; edits of edits give chains of forms."""
    rng = random.Random(seed)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(6, 11))) for _ in range(60)} | {"a" * 6, "a" * 7, "a" * 8}
    for _ in range(3):
        for w in sorted(words)[:80]:
            i = rng.randrange(len(w))
            words.add(rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice(letters) + w[i:], w[:i] + "z" + w[i + 1:]]))
    counts = {w: 5 ** rng.randint(1, 6) for w in sorted(words) if len(w) >= 6}
    found = spellings.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == brute(counts)


def test_words_of_documents(spark):
    texts = ["Letters letters LETTERS,letters_letters", "leters " * 5, "short " * 9, "Écoles écoles " * 5, None, "", "seldom"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {r.word: r.n for r in spellings.word_counts(rows).collect()} == {"letters": 5, "leters": 5, "écoles": 5, "Écoles": 5}


def test_empty_table(spark):
    assert spellings.document_spellings(spark.createDataFrame([], "text string")).collect() == []


def test_no_table_of_words_is_broadcast(spark):
    """A vocabulary that is small when stored still has too many keys for one machine's memory."""
    words = spark.createDataFrame([("letters", 50), ("leters", 5)], "word string, n long")
    for found in (spellings.near_words(words), spellings.spelling_groups(words)):
        assert found.count() == 2
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
