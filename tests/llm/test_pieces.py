"""Encoding and decoding agree with the sentencepiece library."""

from __future__ import annotations

import random

import pyarrow as pa
import sentencepiece

from txnlens.llm import pieces
from txnlens.llm.jobs import default_model_file

PARTS = ["a", "b", "th", "ing", " ", "  ", "▁", "\n", "é", "中", "文", "🙂", "\x00", "    ", "<s>", "<0x41>", "aaaa", "=-=-", "ﬁ", "\t",
         "the", "https://", "9", "1234", "​", "한"]


def test_texts_encode_and_decode_as_in_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    draw = random.Random(2)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 60))) for _ in range(5000)]
    texts += ["".join(draw.choice("ABCDEFabcdefghijklmnoprstuvwxyz0123456789+/的是一不了人我在有") for _ in range(200_000))]
    texts += ["", " ", "x" * 20000, " " * 5000, "-=" * 3000, "abcd" * 5000]
    vocabulary = pieces.load_vocabulary(default_model_file())
    ids = pieces.encode_texts(pa.array(texts), vocabulary)
    expected = library.encode(texts)
    assert ids.to_pylist() == expected
    assert pieces.decode_ids(ids, vocabulary).to_pylist() == [library.decode(x) for x in expected]


def test_any_ids_decode_as_in_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    draw = random.Random(3)
    ids = [[draw.choice([draw.randrange(32000), draw.randrange(3, 259)]) for _ in range(draw.randint(0, 12))] for _ in range(5000)]
    decoded = pieces.decode_ids(pa.array(ids, pa.list_(pa.int32())), pieces.load_vocabulary(default_model_file()))
    assert decoded.to_pylist() == [library.decode(x) for x in ids]


def test_odd_documents(odd_docs, no_docs):
    rows = pieces.tokenize(odd_docs, default_model_file()).collect()
    texts = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    assert sorted((r["doc_id"] or 0, r["decoded"]) for r in rows) == sorted((i or 0, t) for i, t in texts)
    assert all((len(r["ids"]) == 0) == (r["decoded"] == "") for r in rows)
    assert pieces.tokenize(no_docs, default_model_file()).collect() == []
