"""Removal of long byte strings that occur more than once in a collection.

Buckets of equal strings are refined step by step, as when a suffix array is sorted by bucket
numbers: the number of a longer string comes from the numbers of its parts at later offsets. Only
the strings around one chosen gram per window enter the first, coarse buckets; a bucket with
several different members is refined down to single positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.batches import flat_text, pieces

#: Bytes of a string that counts as repeated, and of the grams that form the first buckets.
LENGTH = 200
GRAM = 40
#: A bucket with more different members is refined by Spark position by position, not in one task.
CROWDED = 2000
#: Small enough for the working arrays to stay in the processor's cache.
PIECE_BYTES = 256 << 10

PART = 32


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bucket number of two neighbouring strings from the numbers of both."""
    number = right * np.uint64(0x9E3779B97F4A7C15)
    number ^= left
    number *= np.uint64(0xBF58476D1CE4E5B9)
    number ^= number >> np.uint64(29)
    return number


def _part_numbers(data: np.ndarray) -> np.ndarray:
    """Bucket number of the PART bytes that begin at each position, doubling from 8 bytes."""
    if len(data) < PART:
        return np.zeros(0, np.uint64)
    number = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), 0, (1,)).copy()
    width = 8
    while width < PART:
        number = _pair(number[:-width], number[width:])
        width *= 2
    return number


def _string_numbers(parts: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Bucket number of the ``length`` bytes at each given position."""
    number = parts[at]
    for offset in [*range(PART, length - PART, PART), length - PART]:
        number = _pair(number, parts[at + offset])
    return number


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    held = 1
    while held < width:
        step = min(held, width - held)
        values = np.minimum(values[:-step], values[step:])
        held += step
    return values


def _whole_strings(offsets: np.ndarray, length: int) -> np.ndarray:
    """Whether a string that begins at a position ends inside its text."""
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, offsets[:-1], 1)
    np.add.at(change, np.maximum(offsets[1:] - length + 1, offsets[:-1]), -1)
    return np.cumsum(change[:-1]) > 0


def string_runs(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings whose lowest gram, the first if several are equal, is the same one.

    Returns text index, start in the text, number of strings, number of the gram and number of
    the run's bytes. Equal strings have equal lowest grams wherever they occur.
    """
    data, offsets = flat_text(column)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    parts = _part_numbers(data)
    gram = _pair(parts[:PART - GRAM], parts[GRAM - PART:])
    low = _lowest(gram, LENGTH - GRAM + 1)
    valid = _whole_strings(offsets, LENGTH)[:len(low)]
    goes_on = (low[1:] == low[:-1]) & (gram[:len(low) - 1] != low[:-1]) & valid[1:] & valid[:-1]
    start = np.flatnonzero(valid & ~np.append(False, goes_on))
    count = np.flatnonzero(valid & ~np.append(goes_on, False)) + 1 - start
    text = np.searchsorted(offsets, start, side="right") - 1
    content = _pair(_string_numbers(parts, start, LENGTH), _string_numbers(parts, start + count - 1, LENGTH)) + count.astype(np.uint64)
    return text, start - offsets[text], count, low[start].view(np.int64), content.view(np.int64)


def _merge(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open stretches, as stretches with gaps between them."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])
    return start[new], reach[np.append(new[1:], True)]


def _merge_by_text(text: np.ndarray, start: np.ndarray, end: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``_merge`` within each text."""
    base = offsets[:-1] + np.arange(len(offsets) - 1)
    start, end = _merge(base[text] + start, base[text] + end)
    text = np.searchsorted(base, start, side="right") - 1
    return text, start - base[text], end - base[text]


RUN = "struct<start: int, count: int, gram: bigint, settled: boolean, compared: boolean, crowded: boolean>"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for piece in pieces(batch["text"], PIECE_BYTES):
            text, start, count, gram, content = string_runs(piece)
            ids = batch["text_id"].slice(done, len(piece))
            done += len(piece)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(text)), pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(gram), pa.array(content)],
                names=["text_id", "start", "count", "gram", "content"])


OPEN_NAMES = ["bucket", "text_id", "start", "end", "settled", "body"]


def _open_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is known of each text's runs: settled stretches, and bytes or buckets to compare."""
    last = None
    for batch in batches:
        done = 0
        for piece in pieces(batch["text"], PIECE_BYTES):
            ids = batch["text_id"].slice(done, len(piece)).to_numpy()
            runs = batch["runs"].slice(done, len(piece))
            done += len(piece)
            data, offsets = flat_text(piece)
            text = np.repeat(np.arange(len(piece)), runs.value_lengths().to_numpy())
            start, count, gram, settled, compared, crowded = (x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten())
            fresh = np.append(ids[:1] != last, ids[1:] != ids[:-1])[text]  # copies of a text mostly follow each other
            last = ids[-1]
            t, s, e = _merge_by_text(text[settled & fresh], start[settled & fresh], (start + count + LENGTH - 1)[settled & fresh], offsets)
            found = [(ids[t], ids[t], s, e, True, [None] * len(t))]
            pick = np.flatnonzero(compared & ~crowded & fresh)
            raw, first = data.tobytes(), offsets[text[pick]] + start[pick]
            bodies = [raw[a:b] for a, b in zip(first.tolist(), (first + count[pick] + LENGTH - 1).tolist())]
            found.append((gram[pick], ids[text[pick]], start[pick], start[pick] + count[pick] + LENGTH - 1, False, bodies))
            pick = np.flatnonzero(compared & crowded & fresh)
            if len(pick):
                pick = np.repeat(pick, count[pick])
                place = np.arange(len(pick)) - np.maximum.accumulate(np.where(np.append(True, pick[1:] != pick[:-1]), np.arange(len(pick)), 0))
                at = start[pick] + place
                number = _string_numbers(_part_numbers(data), offsets[text[pick]] + at, LENGTH)
                found.append((_pair(gram[pick].view(np.uint64), number).view(np.int64), ids[text[pick]], at, at + LENGTH, False, [None] * len(pick)))
            for bucket, own, s, e, is_settled, bodies in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket, pa.int64()), pa.array(own, pa.int64()), pa.array(s, pa.int32()), pa.array(e, pa.int32()),
                     pa.array(np.full(len(s), is_settled)), pa.array(bodies, pa.binary())], names=OPEN_NAMES)


def _repeated_in_buckets(rows: pa.Table) -> pa.RecordBatch:
    """Stretches of the rows' bytes that are covered by a string found twice in a bucket."""
    data, offsets = flat_text(rows["body"].combine_chunks())
    at = np.flatnonzero(_whole_strings(offsets, LENGTH))
    row = np.searchsorted(offsets, at, side="right") - 1
    bucket = rows["bucket"].to_numpy()[row].view(np.uint64)
    code = pd.factorize(_pair(bucket, _string_numbers(_part_numbers(data), at, LENGTH)))[0]
    again = np.bincount(code)[code] > 1
    at, row = (at - offsets[row])[again], row[again]
    row, start, end = _merge_by_text(row, at, at + LENGTH, offsets)
    shift = rows["start"].to_numpy()[row]
    return pa.RecordBatch.from_arrays([pa.array(rows["text_id"].to_numpy()[row]), pa.array(start + shift, pa.int32()),
                                       pa.array(end + shift, pa.int32())], names=["text_id", "start", "end"])


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches, from rows in bucket order; a bucket may reach over several batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        known = table.filter(table["body"].is_null())
        yield from known.select(["text_id", "start", "end"]).to_batches()
        table = table.filter(table["body"].is_valid())
        held = table if held is None else pa.concat_tables([held, table])
        if len(held):
            bucket = held["bucket"].to_numpy()
            complete = int(np.flatnonzero(bucket != bucket[-1])[-1]) + 1 if bucket[0] != bucket[-1] else 0
            if complete:
                yield _repeated_in_buckets(held.slice(0, complete))
                held = held.slice(complete)
    if held is not None and len(held):
        yield _repeated_in_buckets(held)


def _cut(column: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans, with the number of removed bytes and of separate gaps."""
    data, offsets = flat_text(column)
    text = np.repeat(np.arange(len(column)), spans.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
    start, end = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans.fill_null([]).flatten().flatten())
    text, start, end = _merge_by_text(text, start, end, offsets)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, offsets[text] + start, 1)
    np.add.at(change, offsets[text] + end, -1)
    keep = np.cumsum(change[:-1]) == 0
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    body = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[keep])])
    n = np.bincount(text, minlength=len(column))
    return pa.StructArray.from_arrays([body.cast(pa.binary()), pa.array(np.diff(offsets) - np.diff(kept)), pa.array(n)],
                                      names=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    A byte goes if a string of LENGTH bytes covers it that also begins at another place, in the
    same document or another one, overlapping or not. Strings never cross documents and are judged
    on the texts as they come in. The kept bytes need not be valid UTF-8. Null and empty texts keep
    nothing and lose nothing; a repeated row is a copy like any other. Other columns are not read.

    Texts are identified by a 64-bit hash and their length.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("text_id", F.xxhash64("text", F.length("text")))
    runs = texts.where(F.length("text") >= LENGTH).select("text_id", "text").mapInArrow(
        _runs, "text_id bigint, start int, count int, gram bigint, content bigint")

    bucket, alike = Window.partitionBy("gram"), Window.partitionBy("gram", "content")
    known = (runs.withColumns({"copies": F.count("*").over(alike), "nth": F.row_number().over(alike.orderBy("text_id", "start"))})
             .withColumn("different", F.count_if(F.col("nth") == 1).over(bucket))
             .where("copies > 1 or different > 1"))
    run = F.struct("start", "count", "gram", (F.col("copies") > 1).alias("settled"),
                   ((F.col("different") > 1) & (F.col("nth") == 1)).alias("compared"), (F.col("different") > CROWDED).alias("crowded"))
    by_text = known.groupBy("text_id").agg(F.collect_set(run).alias("runs"))

    # both joins read the same shuffled texts
    compared = (texts.join(by_text, "text_id").select("doc_id", "text_id", "text", "runs")
                .mapInArrow(_open_strings, "bucket bigint, text_id bigint, start int, end int, settled boolean, body binary"))
    spans = (compared.withColumn("members", F.count("*").over(Window.partitionBy("bucket")))
             .where("settled or body is not null or members > 1").sortWithinPartitions("bucket")
             .mapInArrow(_refine, "text_id bigint, start int, end int")
             .groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    cut = F.arrow_udf(_cut, "struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    return (texts.join(spans, "text_id", "left")
            .select("doc_id", F.length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut"))
            .select("doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept"))
