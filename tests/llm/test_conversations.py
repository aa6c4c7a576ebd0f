"""Conversation repair against a search of all edits, on small made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from eventlens.llm import conversations


def repair(turns):
    """The cheapest edits in order, by a search over (cost, audit); ``turns`` are (role, text) in order."""
    seen, faults = set(), []
    for role, text in turns:
        solid = re.sub(r"[\x20\x09-\x0d]+\Z", "", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, left = heapq.heappop(queue)
        initials = "".join(r[:1] or "-" for r, _ in left)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if not re.fullmatch("s?(ua)*u?", initials) or (at, initials[-2:]) in done:
            continue
        done.add((at, initials[-2:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, (*left, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, left))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*left, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, (*left, (new, text))))
    pairs = list(zip(turns, turns[1:]))
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in pairs)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.mark.parametrize("seed", [1, 2])
def test_cheapest_edits(spark, seed):
    """Invented turns: a few roles and texts, so that all faults and ties occur."""
    rng = random.Random(seed)
    roles, texts = ["system", "user", "assistant", "usher", "tool", ""], ["Hi.", "And then", "Why? \n", " \t", "", "É!", "1", "2.", "3.", "4!", "5?"]
    rows, expected = [], {}
    for conv in range(150):
        turns = [(rng.choices(roles, [2, 6, 6, 1, 1, 1])[0], rng.choice(texts)) for _ in range(rng.randint(1, 9))]
        numbers = sorted(rng.sample(range(20), len(turns)))
        rows += [(conv, n, *t, 0) for n, t in zip(numbers, turns)]
        expected[conv] = (numbers[-1] - numbers[0] + 1 - len(turns), *repair(turns))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit int").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_conversations(frame).collect()}
    assert found == expected


def test_odd_rows(spark):
    """Turns without a number, role, text or conversation, and rows that repeat."""
    rows = [("a", None, "user", "First."), ("a", None, "user", "First."), ("a", 5, None, "Second."), ("a", 7, "user", None),
            (None, 1, "user", "Alone"), ("b", None, "user", " ")]
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_conversations(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()}
    assert found["a"] == (1, *repair([("user", "First."), ("user", "First."), ("", "Second."), ("user", "")]))
    assert found["b"] == (0, *repair([("user", " ")])) and found[None] == (0, *repair([("user", "Alone")]))


def test_long_conversation(spark):
    """One conversation over many batches; endings are shared with a shorter one."""
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for c, n in ((1, 30_001), (2, 9)) for i in range(n)]
    found = {r.conv_id: r for r in conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].cost == 2 and found[1].audit == "K" * 30_001 + "I" and found[2].audit == "K" * 9 + "I"


def test_empty_table(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
