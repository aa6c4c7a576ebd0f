"""Piece encoding against the sentencepiece library, ids and places alike."""

import hashlib

import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from eventlens.llm import pieces

TEXTS = ["", " ", "  ", "a", " a", "a ", "Hello  world", "tabs\tand\nlines\n\n", "naïve café — ½ ﬁne", "日本語 テキスト", "🙂🙃 ok",
         "a▁b ▁", "x" * 3000, "   lead", "trail   ", "éclair 　 wide", " nbsp", "1234567 8", "</s> <s> <unk>", None]


def models():
    plain = pieces.piece_model()
    changed = ModelProto.FromString(plain)
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    changed.normalizer_spec.precompiled_charsmap = ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    changed.normalizer_spec.remove_extra_whitespaces = True
    return {"plain": plain, "mapped": changed.SerializeToString()}


@pytest.mark.parametrize("kind", ["plain", "mapped"])
def test_ids_and_spans_match_library(kind):
    model = models()[kind]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, offsets, starts, ends = pieces.Encoder(model).encode(TEXTS)
    for k, text in enumerate(TEXTS):
        text, part = text or "", slice(offsets[k], offsets[k + 1])
        assert ids[part].tolist() == library.encode(text, add_eos=True), repr(text)
        data, got = text.encode(), list(zip(starts[part].tolist(), ends[part].tolist()))
        assert all(0 <= a <= b <= len(data) for a, b in got)
        if kind == "plain":
            assert b"".join(data[a:b] for a, b in got) == data
        else:
            for (a, b), p in zip(got, library.encode(text, return_type="proto").pieces):
                if p.surface.strip() and not p.piece.startswith("<0x"):
                    assert data[a:b].decode().strip() == p.surface.strip()


def test_table(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(1, " ", 1), (None, "no id", 0)]
    model = pieces.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.ids == library.encode(r.text or "", add_eos=True)
        assert r.decoded == library.decode(r.ids)
    assert pieces.encode_pieces(docs.where("false"), model).count() == 0


def test_digests(spark, data_root):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.piece_model())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for r in pieces.encoded_documents(spark, f"{data_root}/sf0.001").collect():
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
