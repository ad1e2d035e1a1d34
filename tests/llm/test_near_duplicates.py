"""Groups agree with comparing all pairs; sketches estimate similarity."""

from __future__ import annotations

import random
import re

import numpy as np

from txnlens.llm import near_duplicates
from txnlens.llm.components import connected_components


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def _by_pairs(docs, size, percent):
    sets = {i: _shingles(t, size) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def _families(n):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    docs = []
    for family in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([2, 30, 120]))]
        for _ in range(n):
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            docs.append(" ".join(copy).upper() if draw.random() < 0.2 else "\t".join(copy))
    draw.shuffle(docs)
    return list(enumerate([*docs, None, "", " "]))


def test_components_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that groups span several blocks
    docs = _families(25)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    for size, similarity in ((3, 0.85), (5, 0.8)):
        rows = near_duplicates.near_duplicate_groups(frame, size, similarity).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _by_pairs(docs, size, round(100 * similarity))
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_sketches_fill_up_and_estimate_similarity():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 2**63, 1500, dtype=np.uint64)
    sets = [pool[:1000], pool[250:1250], pool[:1], pool[:0]]
    filled = near_duplicates.sketch(np.concatenate(sets), np.array([len(s) for s in sets]), 2048)
    assert (filled[:3] < np.iinfo(np.uint64).max).all()
    assert abs((filled[0] == filled[1]).mean() - 750 / 1250) < 0.05


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(5, 9), (9, 7), (7, 5), (3, 3)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 20 for i in range(20, 41)}, 5: 5, 7: 5, 9: 5}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_odd_documents(odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["component_id"] == r["doc_id"] for r in rows)
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [1, 2, 3, 4, 5, 6, 7, 8] and ids.count(None) == 2
    assert near_duplicates.near_duplicate_groups(no_docs).collect() == []
    assert near_duplicates.keep_one_of_each(no_docs).collect() == []
