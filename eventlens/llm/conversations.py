"""Repair of conversation structure at the least cost, with an audit of every edit.

A sound conversation has an optional system turn and then user and assistant in turn, the
assistant last; or it has no turn at all.  Each turn is reduced to one letter for its role and
fault, and a conversation to the word that these letters spell, its signature.

The signatures of all conversations form one word graph that shares endings.  It is built from
the end: sorted by their reversed signatures, conversations that end alike follow each other and
the next one only adds the nodes before the common ending.  Endings from which every state of
the grammar costs the same, up to a constant, are one node.  A node knows for each grammar state
the cost to the end and the first edits of the cheapest way there, which lead to the next node.
So the best way from a node and state is found once, whatever number of conversations pass it.

A conversation may hold any share of all turns: its turns are sorted and streamed, and what
is kept of them while doing so is their letters, which the audit holds as well, one for each turn.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from eventlens.session import work_dir

SPACE = " \t\n\x0b\f\r"
LEGAL = {"su", "ua", "au"}  # initials of neighbouring roles
STATS = "signature string, gaps long, blank long, duplicate long, truncated long, illegal long"
ROWS = 4096

# Grammar states: nothing yet, after system, after user, after assistant.
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WRITTEN = (2, 2, 3, 2)  # state after the only role that may be written there
COMPLETE = (True, False, False, True)
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1


class WordGraph:
    """The nodes and edges of all signatures seen, each worked out once.

    A letter is a role's initial (``o`` for other roles), upper-case if the turn is truncated,
    or ``x`` for a turn that has to go.
    """

    def __init__(self):
        self.nodes: dict[tuple[int, ...], int] = {}
        self.costs: list[tuple[int, ...]] = []
        self.edges: dict[tuple[str, int], tuple[int, list[tuple[int, str, int]]]] = {}
        self.ends = self._with_inserts([(0, "", q) if COMPLETE[q] else None for q in range(4)])
        self.end = self._node([cost for cost, _, _ in self.ends])

    @staticmethod
    def _with_inserts(ways: list) -> list[tuple[int, str, int]]:
        """The cheapest of each state's way and those that first insert a turn; ties go to the first edits in ASCII order."""
        for _ in range(3):
            for q in range(4):
                then = ways[WRITTEN[q]]
                found = [w for w in (ways[q], then and (then[0] + INSERT, "I" + then[1], then[2])) if w]
                ways[q] = min(found, default=None)
        return ways

    def _node(self, costs: list[int]) -> int:
        key = tuple(c - min(costs) for c in costs)
        if key not in self.nodes:
            self.nodes[key] = len(self.costs)
            self.costs.append(key)
        return self.nodes[key]

    def edge(self, letter: str, node: int) -> tuple[int, list[tuple[int, str, int]]]:
        """The node before ``letter`` and, for each state there, the cost to the end, the edits up to ``node`` and the state in it."""
        if (letter, node) not in self.edges:
            rest, ways = self.costs[node], []
            for q in range(4):
                found = [(DELETE + rest[q], "D", q)]
                if letter != "x":
                    extra, role = TRUNCATED * letter.isupper(), letter.lower()
                    found.append((REROLE + extra + rest[WRITTEN[q]], "R", WRITTEN[q]))
                    if role in KEPT[q]:
                        found.append((extra + rest[KEPT[q][role]], "K", KEPT[q][role]))
                ways.append(min(found))
            ways = self._with_inserts(ways)
            self.edges[letter, node] = self._node([cost for cost, _, _ in ways]), ways
        return self.edges[letter, node]

    def extend(self, path: array, backwards: str) -> None:
        """Add to ``path``, the nodes from the end on, those of the letters of ``backwards`` that it lacks."""
        for letter in backwards[len(path) - 1:]:
            path.append(self.edge(letter, path[-1])[0])

    def audit(self, path: array, backwards: str) -> str:
        """The initials of the cheapest edits of a signature, from its first turn on."""
        state, parts = 0, []
        for k in range(len(backwards) - 1, -1, -1):
            _, edits, state = self.edge(backwards[k], path[k])[1][state]
            parts.append(edits)
        return "".join(parts) + self.ends[state][1]


def cost_of(signature: Column, audit: Column) -> Column:
    """What the edits cost, with one more for each truncated turn that is not deleted."""
    edits = F.split(F.translate(audit, "I", ""), "")
    left = F.zip_with(F.split(signature, ""), edits, lambda letter, edit: letter.rlike("[A-Z]") & (edit != "D"))
    times = lambda initial: F.length(audit) - F.length(F.translate(audit, initial, ""))
    return (DELETE * times("D") + INSERT * times("I") + REROLE * times("R") + TRUNCATED * F.size(F.filter(left, lambda x: x))).cast("long")


def _turns(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("said"))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of sorted turns."""
    done: list[tuple] = []
    conv, open_, letters = None, False, bytearray()

    def close():
        done.append((conv, letters.decode(), last - first + 1 - turns if turns else 0, *faults, illegal))

    def flush():
        columns = list(zip(*done))
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c) for c in columns[1:])],
                                          names=["conv_id", "signature", "gaps", "blank", "duplicate", "truncated", "illegal"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for key, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if not open_ or key != conv:
                if open_:
                    close()
                conv, open_, letters = key, True, bytearray()
                first = last = before = None
                turns, faults, illegal = 0, [0, 0, 0], 0
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            illegal += before is not None and before + initial not in LEGAL
            before = initial
            if fault:
                faults[fault - 1] += 1
            letters += (initial if not fault else initial.upper() if fault == 3 else "x").encode()
        if len(done) >= ROWS:
            yield flush()
    if open_:
        close()
        yield flush()


def describe_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, signature, gaps, blank, duplicate, truncated, illegal``.

    ``gaps`` counts the numbers missing between the first and last turn.  The next three count turns by
    their first fault: no visible character, role and text said before, last visible character not
    one of ``.!?``.  ``illegal`` counts neighbours whose roles may not follow each other.
    """
    solid = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    again = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(F.asc_nulls_first("turn"))) > 1
    slim = _turns(turns).select("conv_id", "turn", "said", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
                                (solid == "").alias("blank"), (~F.right(solid, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    fault = F.when(F.col("blank"), 1).when(F.col("again"), 2).when(F.col("cut"), 3).otherwise(0)
    ordered = slim.repartition("conv_id").withColumn("again", again).select("conv_id", "turn", "said", "initial", fault.alias("fault")) \
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said", "fault")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_signatures, f"conv_id {kind}, {STATS}")


def audit_conversations(described: DataFrame) -> DataFrame:
    """``described`` with the columns ``cost`` and ``audit``: the cheapest edits that repair each conversation.

    The audit has a letter for each edit in order: Keep, Rerole, Delete, Insert.  Of equally
    cheap ways the first in ASCII order is taken.  Blank and repeated turns are deleted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, before = WordGraph(), ""
        path = array("H", [graph.end])
        for batch in batches:
            audits = []
            for backwards in batch.column("backwards").to_pylist():
                if backwards != before or not audits:
                    del path[len(commonprefix((backwards, before))) + 1:]
                    graph.extend(path, backwards)
                    before, audit = backwards, graph.audit(path, backwards)
                audits.append(audit)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(audits, pa.string())], names=[*batch.schema.names, "audit"])

    keyed = described.withColumn("backwards", F.reverse("signature"))
    # the id deals a very common signature to several tasks
    ordered = keyed.repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards")
    schema = T.StructType([*keyed.schema.fields, T.StructField("audit", T.StringType())])
    return ordered.mapInArrow(run, schema).drop("backwards").withColumn("cost", cost_of(F.col("signature"), F.col("audit")))


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns that the audits leave: ``conv_id, place, role, text``, with places from 1.

    Each conversation's turns follow each other in order in one partition.  Inserted turns are empty.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place long, role string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place = None, "", 0, 0, 0
        for batch in batches:
            rows: list[tuple] = []

            def write(role, text):
                nonlocal place
                place += 1
                rows.append((conv, place, role, text))

            def insert():
                nonlocal at, state
                while audit[at:at + 1] == "I":
                    at, state = at + 1, WRITTEN[state]
                    write("user" if state == 2 else "assistant", "")

            for key, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if edits is not None:
                    conv, audit, at, state, place = key, edits, 0, 0, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        state = KEPT[state][role[0]]
                        write(role, text)
                    elif edit == "R":
                        state = WRITTEN[state]
                        write("user" if state == 2 else "assistant", text)
                insert()
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field("conv_id").type), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())], names=["conv_id", "place", "role", "text"])

    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    first = audited.select("conv_id", none("long", "turn"), none("string", "role"), none("string", "text"), none("long", "said"), "audit")
    both = _turns(turns).withColumn("audit", none("string", "audit")).unionByName(first)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), F.asc_nulls_first("turn"), "said") \
        .select("conv_id", "audit", "role", "text").mapInArrow(run, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the hash of the lines ``role:text`` of each conversation of :func:`repaired_turns`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            keys, found = [], []
            for key, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 1:
                    if digest:
                        keys.append(conv)
                        found.append(digest.hexdigest())
                    conv, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(found, pa.string())], names=["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.
    Turns are taken by their number, those without one first; different turns of the same number
    stand in a fixed order.  A null role or text counts as empty, and turns without a ``conv_id``
    form one conversation.  If no turn is left the hash is that of the empty string.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "conversations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    audited = stored(audit_conversations(stored(describe_conversations(turns), "described")), "audited")
    digests = conversation_digests(repaired_turns(turns, audited)).withColumnRenamed("conv_id", "id")
    return audited.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
