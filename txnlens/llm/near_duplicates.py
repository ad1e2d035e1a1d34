"""Near-duplicate documents: fast similarity sketches, banding, exact confirmation, components.

The sketch fills every coordinate in a few rounds of hashed bin placement: in its first rounds
each shingle goes to a random bin with a random value, in later ones to a fixed bin each, and the
lowest round and value stay. So one short pass over the shingles fills all coordinates, and the
share of equal ones estimates the Jaccard similarity with strong concentration.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.batches import by_pieces, flat_text
from txnlens.llm.components import connected_components

#: Coordinates per band. Eight keep unrelated documents apart even among many billions.
BAND_ROWS = 8
#: Chance that a pair just at the threshold shares no band.
MISS_CHANCE = 1e-5
#: Documents per block of candidates; every two blocks of a large group meet in a task of their own.
BLOCK = 512

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def n_bands(similarity: float) -> int:
    """Bands that a pair at the threshold misses with MISS_CHANCE at most."""
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-similarity ** BAND_ROWS))


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: spreads every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the text it is in."""
    inside = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    words = pa.Array.from_buffers(pa.large_binary(), 2 * len(start), [None, pa.py_buffer(np.append(np.stack([start, end], 1).ravel(), len(data))), pa.py_buffer(data)])
    coded = words.take(pa.array(np.arange(0, 2 * len(start), 2))).dictionary_encode()
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False) if len(start) else np.zeros(0, np.uint64)
    return hashes[coded.indices.to_numpy()] if len(start) else hashes, np.searchsorted(offsets, start, side="right") - 1


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all texts end to end, in order per text, and how many each has.

    Words are split at ASCII white space and A-Z lower-cased. A text with fewer than ``size`` words
    has one shingle, one without words none.
    """
    data, offsets = flat_text(column)
    words, text = _word_hashes(LOWERED[data], offsets)
    n_words = np.bincount(text, minlength=len(column))
    first = np.cumsum(n_words) - n_words
    place = np.arange(len(words)) - np.repeat(first, n_words)
    begins = place + size <= np.repeat(n_words, n_words)
    begins[first[(n_words > 0) & (n_words < size)]] = True
    at = np.flatnonzero(begins)
    shingle = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = place[at] + k < n_words[text[at]]
        shingle = np.where(there, _mixed(shingle + words[np.minimum(at + k, len(words) - 1)] + np.uint64(k + 1)), shingle)
    order = np.lexsort((shingle, text[at]))
    shingle, text = shingle[order], text[at][order]
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1]))[:len(shingle)]
    return shingle[new], np.bincount(text[new], minlength=len(column))


def sketch(shingles: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set with shingles, all filled.

    Round r of the first ``size`` rounds puts each shingle into a hashed bin, with r before its
    hashed value. A set whose bins are full takes no further part; what is still empty after that
    is filled by one more round per bin, in which every shingle competes.
    """
    sets = np.repeat(np.arange(len(counts)), counts)
    filled = np.full((len(counts), size), np.iinfo(np.uint64).max, np.uint64)
    active = counts > 0
    for r in range(2 * size):
        going = active[sets]
        own, x = sets[going], _mixed(shingles[going] + np.uint64((r + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        if not len(own):
            break
        bins = (x >> np.uint64(32)) % np.uint64(size) if r < size else np.full(len(own), r - size, np.uint64)
        value = np.uint64(r << 48) | (_mixed(x) >> np.uint64(16))
        np.minimum.at(filled.reshape(-1), own * size + bins.astype(np.int64), value)
        active = active & (filled == np.iinfo(np.uint64).max).any(axis=1)
    return filled


SKETCHED = "struct<n_shingles: bigint, content: bigint, bands: array<bigint>>"


def _content(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    total = np.append(np.uint64(0), np.cumsum(_mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
    ends = np.cumsum(counts)
    return _mixed(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _sketches(size: int, bands: int) -> Callable[[str], Column]:
    """For each text: size and hash of its shingle set, and a hash of each band of its sketch."""
    def run(column: pa.Array) -> pa.Array:
        shingles, counts = shingle_sets(column, size)
        filled = sketch(shingles, counts, bands * BAND_ROWS).reshape(len(column), bands, BAND_ROWS)
        band = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(column), 1))
        for k in range(BAND_ROWS):
            band = _mixed(band + filled[:, :, k])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * bands, pa.int32()), pa.array(band.reshape(-1).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(_content(shingles, counts)), lists],
                                          names=["n_shingles", "content", "bands"])
    return F.arrow_udf(by_pieces(run), SKETCHED)


def _similar_pairs(left: tuple, right: tuple, percent: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two blocks of sets whose similarity reaches the threshold.

    Shared shingles are counted through an index of the right block, one set of the left at a time.
    """
    (a, a_count), (b, b_count) = left, right
    owner = np.repeat(np.arange(len(b_count)), b_count)
    order = np.argsort(b, kind="stable")
    b, owner = b[order], owner[order]
    lo, hi = np.searchsorted(b, a, "left"), np.searchsorted(b, a, "right")
    ends = np.cumsum(a_count)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for i, (end, n) in enumerate(zip(ends.tolist(), a_count.tolist())):
        length = (hi - lo)[end - n:end]
        stretch = np.cumsum(length)
        at = np.arange(stretch[-1] if n else 0) + np.repeat(lo[end - n:end] - stretch + length, length)
        shared = np.bincount(owner[at], minlength=len(b_count))
        match = np.flatnonzero(100 * shared >= percent * (n + b_count - shared))
        match = match[match > i] if same else match
        found.append((np.full(len(match), i), match))
    return tuple(np.concatenate(x) for x in zip(*found))


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same documents as all given ones, one fewer than documents at most."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x
    links = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := find(x)) != (q := find(y)):
            root[max(p, q)] = min(p, q)
            links.append((x, y))
    return links


def _confirm(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between the documents of one or two blocks, confirmed on their full shingle sets."""
    def run(table: pa.Table) -> pa.Table:
        blocks = []
        for block in pc.unique(table["block"]):
            part = table.filter(pc.equal(table["block"], block))
            shingles, counts = shingle_sets(part["text"].combine_chunks(), size)
            meant = _content(shingles, counts) == part["content"].to_numpy()  # a repeated doc_id may have other texts
            blocks.append((part["id"].to_numpy()[meant], shingles[np.repeat(meant, counts)], counts[meant]))
        first, last = blocks[0], blocks[-1]
        i, j = _similar_pairs(first[1:], last[1:], percent, len(blocks) == 1)
        links = _forest(first[0][i], last[0][j])
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})
    return run


def _confirmed_links(docs: DataFrame, sets: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links between the merged documents of each candidate group, enough to connect them.

    A group is dealt to blocks of about BLOCK documents, and each two of its blocks meet in one
    task. Small groups share blocks, since every link found is a true one.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    shared_blocks = F.ceil(F.lit(groups.count()) / BLOCK)
    n_blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (groups.join(sizes, "component").join(sets.select("id", "content"), "id")
             .select("id", "content", n_blocks.alias("n_blocks"),
                     F.when(n_blocks > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), shared_blocks)).alias("deck"),
                     F.pmod(F.xxhash64("id"), n_blocks).cast("int").alias("block")))
    pairs = (docs.select(F.col("doc_id").alias("id"), "text").join(dealt, "id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select("deck", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "content", "text"))
    return pairs.groupBy("deck", "low", "high").applyInArrow(_confirm(size, percent), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of word shingles have at least the given Jaccard similarity
    (in whole percent). ``component_id`` is the least doc_id that a document reaches over links,
    itself included, and ``kept`` marks the document that has it. Null and empty texts have no
    shingles and are linked with nothing. Rows that repeat a doc_id count as one document. A row
    with a null doc_id has no component and is kept. Other columns are not read.

    Documents with equal shingle sets are merged first. Those that share a band with another one
    form candidate groups, and within a group all sets are compared in blocks, so that no task
    holds a whole group.
    """
    percent, bands = round(100 * similarity), n_bands(similarity)
    measured = docs.select("doc_id", _sketches(shingle_words, bands)("text").alias("s")).select("doc_id", "s.*").checkpoint()
    sets = (measured.where("doc_id is not null and n_shingles > 0").groupBy("content")
            .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")).checkpoint())
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(shared, "band").where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    groups = connected_components(candidates).checkpoint()
    linked = connected_components(_confirmed_links(docs, sets, groups, shingle_words, percent))
    members = sets.join(linked, "id", "left").select("content", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return (measured.join(members, "content", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs``, all columns as they are, with one row of each near-duplicate group.

    Rows that repeat a doc_id are one document. Rows with a null doc_id all stay.
    """
    kept = near_duplicate_groups(docs, shingle_words, similarity).where("kept and doc_id is not null").select("doc_id").distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    one = rows.join(kept, "doc_id", "left_semi").withColumn("nth", nth).where("nth = 1").select("row.*")
    return one.unionByName(docs.where("doc_id is null"))
