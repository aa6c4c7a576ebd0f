"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

A text is normalised with the model's own compiled character map: at each place the longest
key of the map is replaced, and every resulting byte remembers the bytes it came from.  The
normalised text falls into words that no piece of the vocabulary crosses.  Each distinct word
is merged into pieces once per worker, and whole batches of texts are then put together from
these with array operations.  Piece lengths, summed along the text and projected through the
recorded alignment, give byte spans in the original.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from eventlens.llm.batches import add_columns
from eventlens.sources.tables import table_path

KEPT_WORDS = 500_000
SPACE = "▁"  # how the vocabulary writes a space


def character_rules(compiled: bytes) -> dict[str, str]:
    """The replacements held in a compiled character map: a double-array trie followed by its strings."""
    if not compiled:
        return {}
    size = struct.unpack_from("<I", compiled)[0]
    units, strings = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:]
    jump = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    rules, todo, letters = {}, [(int(jump(units[0])), b"")], np.arange(1, 256)
    while todo:
        base, key = todo.pop()
        at = base ^ letters
        at = np.where(at < len(units), at, 0)
        for letter in letters[(units[at] & 0x800000FF) == letters].tolist():
            unit = int(units[base ^ letter])
            child, longer = (base ^ letter) ^ jump(unit), key + bytes([letter])
            if unit >> 8 & 1:
                value = int(units[child]) & 0x7FFFFFFF
                rules[longer.decode()] = strings[value:strings.index(b"\0", value)].decode()
            todo.append((child, longer))
    return rules


class Encoder:
    """Encodes texts with a SentencePiece model given as bytes."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        spec, kinds = proto.normalizer_spec, ModelProto.SentencePiece
        self.rules = character_rules(spec.precompiled_charsmap)
        self.longest = max(map(len, self.rules), default=0)
        self.squeeze = spec.remove_extra_whitespaces
        self.prefix = int(spec.add_dummy_prefix)
        self.starts = re.compile("[" + "".join(map(re.escape, sorted({k[0] for k in self.rules}))) + "]") if self.rules else None
        plain = [p.piece for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        crossing = any(SPACE in p.lstrip(SPACE) for p in plain)
        self.words = re.compile("(?s).+" if crossing else " *[^ ]+| +")
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces], np.int32)
        self.bytes = {i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        proto.normalizer_spec.CopyFrom(NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        self.merger = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown, self.end = self.merger.unk_id(), self.merger.eos_id()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}  # the end id is kept as the empty word
        self.first, self.count = array("q", [0]), array("q", [1])
        self.ids, self.lengths = array("i", [self.end]), array("i", [0])

    def normalise(self, text: str) -> tuple[str, np.ndarray | None, np.ndarray | None]:
        """The normalised text, and for each of its bytes where the source bytes start and end (None: unchanged)."""
        if not self.rules and not self.squeeze:
            return text, None, None
        parts: list[bytes] = []
        starts: list[np.ndarray] = []
        ends: list[np.ndarray] = []
        source = 0

        def put(new: bytes, old: int, copied: bool) -> None:
            nonlocal source
            parts.append(new)
            starts.append(source + np.arange(len(new)) if copied else np.full(len(new), source))
            ends.append(source + np.arange(1, len(new) + 1) if copied else np.full(len(new), source + old))
            source += old

        at = 0
        for m in self.starts.finditer(text) if self.starts else ():
            i = m.start()
            if i < at:
                continue
            for n in range(min(self.longest, len(text) - i), 0, -1):
                new = self.rules.get(text[i:i + n])
                if new is not None:
                    put(before := text[at:i].encode(), len(before), True)
                    put(new.encode(), len(text[i:i + n].encode()), False)
                    at = i + n
                    break
        put(rest := text[at:].encode(), len(rest), True)
        data = np.frombuffer(b"".join(parts), np.uint8)
        start, end = np.concatenate(starts), np.concatenate(ends)
        if self.squeeze:
            space = data == 32
            keep = ~(space & np.append(True, space[:-1]))
            if keep.any() and space[kept := np.flatnonzero(keep)[-1]]:
                keep[kept] = False
            data, start, end = data[keep], start[keep], end[keep]
        return data.tobytes().decode(), start, end

    def learn(self, words: list[str]) -> None:
        """Merge new words into pieces and keep the result."""
        found = self.merger.encode([w.replace(" ", SPACE) for w in words], num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        count = np.fromiter(map(len, found), np.int64, len(found))
        at = np.append(0, np.cumsum(count))
        lengths = self.sizes[ids]
        unclear = {k for k, w in enumerate(words) if SPACE in w} | set((np.searchsorted(at, np.flatnonzero(ids == self.unknown), "right") - 1).tolist())
        for k in unclear:
            lengths[at[k]:at[k + 1]] = self.measure(words[k], found[k])
        self.known.update(zip(words, range(len(self.first), len(self.first) + len(words))))
        self.first.frombytes((at[:-1] + len(self.ids)).tobytes())
        self.count.frombytes(count.tobytes())
        self.ids.frombytes(ids.tobytes())
        self.lengths.frombytes(lengths.tobytes())

    def measure(self, word: str, ids: list[int]) -> list[int]:
        """Bytes of ``word`` under each piece, where pieces alone don't tell."""
        found, at = [], 0
        surfaces = self.merger.encode(word.replace(" ", SPACE), out_type=str)
        data = word.encode()
        for i, piece in zip(ids, surfaces):
            size = 1 if i in self.bytes else len(data[at:].decode()[:len(piece)].encode())
            found.append(size)
            at += size
        return found

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each closed by the end id; where each text's ids start; byte spans."""
        if len(self.known) > KEPT_WORDS or len(self.ids) > 8 * KEPT_WORDS:
            self.forget()
        words, moved, pieces = [], [], [0]
        for text in texts:
            text, start, end = self.normalise(text or "")
            words += self.words.findall(" " * self.prefix + text) if text else []
            words.append("")
            moved.append((start, end))
            pieces.append(len(words))
        if new := list({w for w in words if w not in self.known}):
            self.learn(new)
        code = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        first, count = np.frombuffer(self.first, np.int64)[code], np.frombuffer(self.count, np.int64)[code]
        after = np.append(0, np.cumsum(count))
        at = np.repeat(first - after[:-1], count) + np.arange(after[-1])
        ids, sizes = np.frombuffer(self.ids, np.int32)[at], np.frombuffer(self.lengths, np.int32)[at]
        offsets = after[pieces]
        total = np.append(0, np.cumsum(sizes, dtype=np.int64))
        shift = np.repeat(total[offsets[:-1]] + self.prefix, np.diff(offsets))
        starts, ends = np.maximum(total[:-1] - shift, 0), np.maximum(total[1:] - shift, 0)
        for k, (start, end) in enumerate(moved):
            if start is not None and len(start):
                part = slice(offsets[k], offsets[k + 1])
                empty = starts[part] == ends[part]
                last = np.minimum(starts[part], len(start) - 1)
                starts[part], ends[part] = (
                    np.where(starts[part] < len(start), start[last], end[-1]),
                    np.where(empty, np.where(starts[part] < len(start), start[last], end[-1]), end[np.maximum(ends[part] - 1, 0)]))
        return ids, offsets, starts, ends


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


@lru_cache(maxsize=2)
def processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends`` to documents with a column ``text``.

    ``ids`` are those the sentencepiece library gives, closed by the end id; ``starts`` and
    ``ends`` are byte offsets in the UTF-8 text.  Null and empty texts give the end id alone.
    """
    def make(texts: pa.Array) -> list[pa.Array]:
        ids, offsets, starts, ends = encoder(model).encode(texts.to_pylist())
        offsets = pa.array(offsets.astype(np.int32))
        return [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (ids, starts, ends)]

    return add_columns(docs, "text", "ids array<int>, starts array<int>, ends array<int>", make)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that the ids in the column ``ids`` stand for. Null counts as no ids."""
    def make(ids: pa.Array) -> list[pa.Array]:
        flat, at = ids.flatten().to_numpy(zero_copy_only=False).tolist(), np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))).tolist()
        return [pa.array(processor(model).decode([flat[a:b] for a, b in zip(at, at[1:])], num_threads=1), pa.string())]

    return add_columns(encoded, "ids", "decoded string", make)


def piece_model(folder: str | None = None) -> bytes:
    """The bytes of ``piece_bpe_32k.model`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of ids, with digests of its ids and of the text decoded from them."""
    model = piece_model()
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    ids = encode_pieces(docs, model).select("doc_id", "ids")
    return decode_pieces(ids, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
