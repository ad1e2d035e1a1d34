"""Removal of repeated strings agrees with counting every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from txnlens.llm import substrings

LENGTH = substrings.LENGTH


def _by_counting(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + LENGTH] for b in raw for i in range(len(b) - LENGTH + 1))
    results = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - LENGTH + 1):
            if seen[b[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\x01" * LENGTH
        spans = sum(gone[i] > (gone[i - 1] if i else 0) for i in range(len(b)))
        results.append((len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return results


def _texts():
    draw = random.Random(5)

    def words(n):
        return " ".join(draw.choice(["alpha", "be", "gammaé", "de", "eps", "z"]) + str(draw.randrange(50)) for _ in range(n))
    common, base = words(80), words(300)
    kinds = [
        lambda: words(60) + common + words(60),
        lambda: base[:draw.randrange(len(base))] + "#" + base[draw.randrange(len(base)):],
        lambda: common[draw.randrange(200):] + words(5) + common[:draw.randrange(400)],
        lambda: "a" * draw.randrange(600) + words(3),
        lambda: "ab" * draw.randrange(300),
        lambda: words(3) + "xyz" * 80,
        lambda: base,
        lambda: draw.choice([None, ""]),
        lambda: words(100)[:draw.choice([199, 200, 201, 50])],
    ]
    return [kinds[i % len(kinds)]() for i in range(220)]


@pytest.mark.parametrize("crowded", [substrings.CROWDED, 3])
def test_same_as_counting_every_string(spark, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in substrings.remove_repeats(docs).collect()}
    assert got == dict(enumerate(_by_counting(texts)))


def test_a_string_repeated_only_within_one_text_goes(spark):
    docs = spark.createDataFrame([(1, "q" * 230), (2, "r" * 199)], "doc_id bigint, text string")
    assert {(r["doc_id"], r["n_removed"]) for r in substrings.remove_repeats(docs).collect()} == {(1, 230), (2, 0)}


def test_odd_documents(odd_docs, no_docs):
    texts = [r["text"] for r in odd_docs.collect() if len(r["text"] or "") < 10_000]
    small = odd_docs.where("text is null or length(text) < 10000")
    got = Counter((r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in substrings.remove_repeats(small).collect())
    assert got == Counter(_by_counting(texts))
    assert substrings.remove_repeats(odd_docs).count() == odd_docs.count()
    assert substrings.remove_repeats(no_docs).collect() == []
