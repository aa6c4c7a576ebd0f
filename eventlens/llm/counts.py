"""Token counts that follow edits without encoding whole texts again.

Each text is cut into leaves where a new pre-token surely begins, and a segment tree over the
leaves keeps their numbers of characters and tokens.  An edit encodes only the leaves that it
touches, with a character of context on either side, and renews the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlens.llm.batches import add_columns, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 2048
TREE = "struct<chars:array<int>,tokens:array<int>>"

# A single space between a visible character and a letter always starts a pre-token.
_CUT = re.compile(r"(?<=\S) (?=[A-Za-z])")


def rank_file(folder: str | None = None) -> bytes:
    """The bytes of ``byte_bpe_50k.tiktoken`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


class TokenTree:
    """Sums of characters and tokens; node ``i`` has the children ``2i`` and ``2i+1``, and node 1 the totals."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.first = chars, tokens, len(chars) // 2

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        first = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = []
        for k in range(2):
            row = [0] * first + [leaf[k] for leaf in leaves] + [0] * (first - len(leaves))
            for i in range(first - 1, 0, -1):
                row[i] = row[2 * i] + row[2 * i + 1]
            sums.append(row)
        return cls(*sums)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where it begins."""
        node, begin = 1, 0
        while node < self.first:
            node *= 2
            if place - begin >= self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node - self.first, begin

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        node, more, extra = leaf + self.first, chars - self.chars[leaf + self.first], tokens - self.tokens[leaf + self.first]
        while node:
            self.chars[node] += more
            self.tokens[node] += extra
            node //= 2


class Counter:
    def __init__(self, ranks: bytes):
        self.encode = encoding(ranks).encode_ordinary
        self.encoded = 0  # characters encoded so far

    def leaves(self, text: str) -> list[tuple[int, int]]:
        found, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + LEAF)
            part = text[at:cut.start() if cut else len(text)]
            found.append((len(part), len(self.encode(part))))
            self.encoded += len(part)
            at += len(part)
        return found

    def edit(self, text: str, tree: TokenTree, start: int, end: int, new: str) -> tuple[str, TokenTree]:
        """Put ``new`` in place of the characters from ``start`` up to ``end``."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        first, begin = tree.leaf_at(max(start - 1, 0))
        last, last_begin = tree.leaf_at(min(end + 1, max(len(text) - 1, 0)))
        after = last_begin + tree.chars[tree.first + last]
        fresh = self.leaves(text[begin:start] + new + text[end:after])
        text = text[:start] + new + text[end:]
        if len(fresh) <= last - first + 1:
            for k in range(first, last + 1):
                tree.set(k, *(fresh[k - first] if k - first < len(fresh) else (0, 0)))
            return text, tree
        old = list(zip(tree.chars[tree.first:], tree.tokens[tree.first:]))
        return text, TokenTree.over([leaf for leaf in old[:first] + fresh + old[last + 1:] if leaf[0]])


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``tree``, the sums over each ``text``, whose first ``tokens`` sum but one is the text's count. Null counts as empty."""
    def make(texts: pa.Array) -> list[pa.Array]:
        counter = Counter(ranks)
        trees = [TokenTree.over(counter.leaves(t or "")) for t in texts.to_pylist()]
        return [pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}))]

    return add_columns(docs, "text", f"tree {TREE}", make)


def apply_edits(counted: DataFrame, ranks: bytes) -> DataFrame:
    """Apply each row's ``edits``, in order, to its ``text`` and ``tree``.

    ``edits`` is an array of structs ``start, end, new`` with character offsets in the text
    as the edits before have left it; offsets outside of it are moved to its ends, and null
    counts as 0 or as no text.  Adds ``n_before`` and ``n_tokens``, the counts before and
    after, and ``n_encoded``, how many characters had to be encoded.
    """
    added = T.StructType.fromDDL("n_before long, n_tokens long, n_encoded long")
    kept = [f for f in counted.schema.fields if f.name not in added.names]
    schema = T.StructType([*kept, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts, trees, numbers = [], [], []
            for text, sums, edits in zip(*(part.column(c).to_pylist() for c in ("text", "tree", "edits"))):
                tree, counter = TokenTree(sums["chars"], sums["tokens"]), Counter(ranks)
                before = tree.tokens[1]
                for e in edits or ():
                    text, tree = counter.edit(text or "", tree, e["start"] or 0, e["end"] or 0, e["new"] or "")
                texts.append(text)
                trees.append({"chars": tree.chars, "tokens": tree.tokens})
                numbers.append((before, tree.tokens[1], counter.encoded))
            made = {"text": texts, "tree": trees} | dict(zip(added.names, zip(*numbers)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], part.schema.field(f.name).type if f.name in ("text", "tree") else pa.int64()) if f.name in made
                 else part.column(f.name) for f in schema.fields], names=schema.names)

    return counted.mapInArrow(run, schema)
