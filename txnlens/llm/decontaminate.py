"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of template
tokens are matched by hash, and the values behind the placeholders must map one to one between the
question and the document, so that a re-parameterised question counts and mere likeness does not.
Documents and questions meet in a Spark join of window numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import by_pieces, flat_text
from txnlens.operators.joins import bounded_broadcast
from txnlens.session import checkpoint_root

#: Template tokens per window; a shorter question is one window.
WINDOW = 8
#: Questions with fewer tokens say too little to be recognised with other values, only word for word.
LEAST_TOKENS = 5
#: Questions with fewer tokens are everyday phrases and never count.
LEAST_WORDS = 3
#: Share of a question's windows that a document must have, in the question's order.
COVERAGE = 0.5
#: So many tokens of a question in a row, word for word, count whatever share of it they are.
COPIED_TOKENS = 50
#: Size of the filter that every task holds, a power of two (8 MB). With some ten million benchmark windows it
#: begins to let others pass, too, which costs time in the join but changes no result.
FILTER_BITS = 1 << 26
#: So many rows of benchmark windows, or digests of leaking texts, go to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
#: Words that make up written numbers, alone or joined by hyphens.
NUMBER_WORDS = ("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
                "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion trillion dozen").split()
NUMBERS = re.compile(rf"[+-]?[$€£¥₹]?\d[\d.,:/]*(?:st|nd|rd|th|%)?|(?:{'|'.join(NUMBER_WORDS)})(?:-(?:{'|'.join(NUMBER_WORDS)}))*")
UNITS = frozenset("mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
                  "g kg mg gram grams kilogram kilograms ounce ounces pound pounds ton tons l ml liter liters litre litres gallon gallons "
                  "second seconds minute minutes hour hours day days week weeks month months year years "
                  "dollar dollars cent cents euro euros rupee rupees yen percent degrees mph kmh watt watts volt volts".split())
#: So many capitalised words in a row are one name; longer rows are rather a title.
NAME_WORDS = 3
EDGES = re.compile(r"^\W+|\W+$")


def _token(word: str) -> tuple[str, str, bool, bool]:
    """Plain token and its placeholder type ('' if none), whether it may be a name, whether it ends a sentence."""
    bare = EDGES.sub("", word)
    plain = bare.lower()
    kind = NUMBER if NUMBERS.fullmatch(plain) else UNIT if plain in UNITS else ""
    return plain, kind, bare[:1].isupper() and bare[1:].islower() and not kind, word.rstrip("\"')]}»”’")[-1:] in ".?!:;|"


def _numbers_of(tokens: list[str]) -> np.ndarray:
    """A stable 64-bit number for each different token."""
    return pd.util.hash_array(np.array(tokens, dtype=object), categorize=False) if tokens else np.zeros(0, np.uint64)


@dataclass(frozen=True)
class Templates:
    """Texts as tokens, end to end.

    Each has its template token, the same with names as written, and the plain token; whether it is a
    placeholder, or a capitalised word that opens a sentence and so may be no name; and its text.
    """
    token: np.ndarray
    named: np.ndarray
    plain: np.ndarray
    is_slot: np.ndarray
    is_opening: np.ndarray
    text: np.ndarray


def _join_names(read: Templates, is_name: np.ndarray, opens: np.ndarray) -> Templates:
    """Turn neighbouring names, as in ``New York``, into one, unless a sentence ends between them."""
    follows = np.append(False, is_name[1:] & is_name[:-1] & ~opens[1:] & (read.text[1:] == read.text[:-1]))[:len(is_name)]
    starts = np.flatnonzero(~follows)
    size = np.diff(np.append(starts, len(follows)))
    joined = (size > 1) & (size <= NAME_WORDS)
    if not joined.any():
        return read
    place = (np.arange(len(follows)) - np.repeat(starts, size)).astype(np.uint64)
    whole = np.add.reduceat(read.plain * (np.uint64(2) * place + np.uint64(1)), starts)[joined]
    at = starts[joined]
    named, plain, is_slot, is_opening = (x.copy() for x in (read.named, read.plain, read.is_slot, read.is_opening))
    named[at], plain[at], is_slot[at], is_opening[at] = whole, whole, True, False
    keep = ~follows | ~np.repeat(joined, size)
    return Templates(*(x[keep] for x in (read.token, named, plain, is_slot, is_opening, read.text)))


def templates(column: pa.Array) -> Templates:
    """Canonical tokens of each text; every capitalised word may be a name."""
    data, offsets = flat_text(column)
    inside = ~np.isin(data, [9, 10, 11, 12, 13, 32])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])[:len(inside)]))
    end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False)[:len(inside)])) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    bounds = np.append(np.stack([start, end], 1).ravel(), len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), 2 * len(start), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = words.take(pa.array(np.arange(0, 2 * len(start), 2))).dictionary_encode()
    code = coded.indices.to_numpy()
    read = [_token(word.decode("utf-8", "replace")) for word in coded.dictionary.to_pylist()]
    plain = _numbers_of([r[0] for r in read])
    typed = _numbers_of([r[1] or r[0] for r in read])
    name, slot, ends, empty = (np.array([test(r) for r in read], bool) for test in (lambda r: r[2], lambda r: r[1] != "", lambda r: r[3], lambda r: not r[0]))
    opens = np.append(True, ends[code][:-1] | (text[1:] != text[:-1]))[:len(code)]
    is_name = name[code]
    token = np.where(is_name, _numbers_of([NAME])[0], typed[code])
    keep = ~empty[code]
    read = Templates(token[keep], typed[code][keep], plain[code][keep], (is_name & ~opens | slot[code])[keep], (is_name & opens)[keep], text[keep])
    return _join_names(read, is_name[keep], opens[keep])


def _windows(tokens: np.ndarray, size: int) -> np.ndarray:
    """A number for each stretch of ``size`` neighbouring tokens."""
    number = np.zeros(max(0, len(tokens) - size + 1), np.uint64)
    for k in range(size if len(number) else 0):
        number = (number ^ tokens[k:len(number) + k]) * np.uint64(0x9E3779B97F4A7C15)
        number ^= number >> np.uint64(32)
    return number


def _both_windows(read: Templates | Question, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of template tokens with their positions, and again with names as written, for texts in other capitals."""
    number, named = _windows(read.token, size), _windows(read.named, size)
    other = np.flatnonzero(number != named)
    return np.concatenate([number, named[other]]), np.concatenate([np.arange(len(number)), other])


@dataclass(frozen=True)
class Question:
    token: np.ndarray
    named: np.ndarray
    plain: np.ndarray
    is_slot: np.ndarray
    is_opening: np.ndarray
    size: int


class _Place:
    """A stretch of a document laid beside a question: the shifts that belong to it and what its placeholders stand for."""

    def __init__(self, question: Question, plain: np.ndarray) -> None:
        self.question, self.plain = question, plain
        self.there: dict[int, int] = {}
        self.back: dict[int, int] = {}
        self.parts: list[tuple[int, np.ndarray]] = []
        self.windows: set[int] = set()

    def _values(self, shift: int, at: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        own = np.unique(at[:, None] + np.arange(self.question.size))
        own = own[wanted[own]]
        return own, list(zip(self.question.plain[own].tolist(), self.plain[own + shift].tolist()))

    def join(self, shift: int, at: np.ndarray) -> bool:
        """Add the windows of one shift if they are new and their placeholders map one to one with those here."""
        if self.windows.issuperset(at.tolist()):
            return False
        there, back = {}, {}
        for a, b in self._values(shift, at, self.question.is_slot)[1]:
            if self.there.get(a, there.setdefault(a, b)) != b or there[a] != b or self.back.get(b, back.setdefault(b, a)) != a or back[b] != a:
                return False
        self.there |= there
        self.back |= back
        self.parts.append((shift, at))
        self.windows.update(at.tolist())
        return True

    def count(self) -> int:
        """Windows of the question found here.

        A word that opens a sentence may be a name or not. If it contradicts the names, its windows
        don't count; if nothing else confirms its change, they only count beside windows without such a word.
        """
        there, back, sure, unsure = dict(self.there), dict(self.back), set(), set()
        read = [(at, *self._values(shift, at, self.question.is_opening)) for shift, at in self.parts]
        uses = Counter(pair for at, own, values in read for pair in set(zip(own.tolist(), values)))
        often = Counter(values for _, values in uses)
        for at, own, values in read:
            wrong, alone = np.zeros(len(at), bool), np.zeros(len(at), bool)
            for p, (a, b) in zip(own.tolist(), values):
                holds = (at <= p) & (p < at + self.question.size)
                if there.setdefault(a, b) != b or back.setdefault(b, a) != a:
                    wrong |= holds
                elif a != b and a not in self.there and often[a, b] == 1:
                    alone |= holds
            sure.update(at[~wrong & ~alone].tolist())
            unsure.update(at[~wrong & alone].tolist())
        return len(sure | unsure) if sure else 0


def _copied(question: Question, at: np.ndarray, shift: np.ndarray, plain: np.ndarray) -> int:
    """Most neighbouring windows that are the same word for word, if they hold COPIED_TOKENS."""
    least = COPIED_TOKENS - question.size + 1
    if len(at) < least:
        return 0
    same = np.all([question.plain[at + k] == plain[at + shift + k] for k in range(question.size)], axis=0)
    at, shift = at[same], shift[same]
    ends = np.flatnonzero(np.append((np.diff(at) != 1) | (np.diff(shift) != 0), True)) if len(at) else np.zeros(0, np.int64)
    longest = int(np.diff(ends, prepend=-1).max(initial=0))
    return longest if longest >= least else 0


def _best_match(question: Question, at: np.ndarray, found: np.ndarray, plain: np.ndarray) -> float:
    """Largest share of the question's windows that one place of the document has in order; 0 if that is no leak.

    ``at`` and ``found`` pair window positions of question and document. Windows at the same distance
    belong to one place. Those at a neighbouring distance, as after an added word, join it if their
    placeholders agree.
    """
    total = len(question.token) - question.size + 1
    if question.size < LEAST_TOKENS:
        return float(np.all(question.plain == plain[found[:, None] + np.arange(question.size)], axis=1).any())
    if len(at) < min(COVERAGE * total, COPIED_TOKENS - question.size + 1):
        return 0.0
    shift, at = np.unique(np.stack([found - at, at], 1), axis=0).T
    best = _copied(question, at, shift, plain)
    shifts, starts = np.unique(shift, return_index=True)
    parts = np.split(at, starts[1:])
    sizes = np.diff(np.append(starts, len(at)))
    first = np.searchsorted(shifts, shifts - len(question.token))
    last = np.searchsorted(shifts, shifts + len(question.token), "right")
    bounds = np.append(starts, len(at))
    within = bounds[last] - bounds[first]
    for seed in np.argsort(-sizes, kind="stable").tolist():
        least = max(COVERAGE * total, best + 1)
        if best == total:
            break
        if within[seed] < least or len(np.unique(at[bounds[first[seed]]:bounds[last[seed]]])) < least:
            continue
        place = _Place(question, plain)
        if not place.join(int(shifts[seed]), parts[seed]):
            continue
        for way in (range(seed + 1, last[seed]), range(seed - 1, first[seed] - 1, -1)):
            end = shifts[seed]
            for i in way:
                if len(place.windows) == total or abs(shifts[i] - end) > question.size:
                    break
                if place.join(int(shifts[i]), parts[i]):
                    end = shifts[i]
        if len(place.windows) >= least and (count := place.count()) >= least:
            best = count
    return best / total


WINDOWS = "array<struct<size: int, number: bigint, least: int>>"
HITS = "array<struct<number: bigint, at: int, words: binary>>"


def _numbered(read: Templates | Question, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each stretch of ``size`` tokens, and where it begins; short ones go by their very words."""
    number, at = _both_windows(read, size) if size >= LEAST_TOKENS else (_windows(read.plain, size), np.arange(max(0, len(read.plain) - size + 1)))
    return number.view(np.int64), at


def _questions(texts: pa.Array) -> list[Question | None]:
    """Each text as a question, or None if it has fewer than LEAST_WORDS tokens."""
    read = templates(texts)
    ends = np.searchsorted(read.text, np.arange(len(texts) + 1)).tolist()
    return [Question(read.token[a:b], read.named[a:b], read.plain[a:b], read.is_slot[a:b], read.is_opening[a:b], min(WINDOW, b - a))
            if b - a >= LEAST_WORDS else None for a, b in zip(ends, ends[1:])]


def _item_windows(texts: pa.Array) -> pa.Array:
    """The different windows of each question, and how many of them a document needs at least."""
    rows = []
    for question in _questions(texts):
        size = question.size if question else 0
        least = int(min(-(-COVERAGE * (len(question.token) - size + 1) // 1), COPIED_TOKENS - size + 1)) if question else 0
        rows.append([{"size": size, "number": number, "least": least} for number in np.unique(_numbered(question, size)[0]).tolist()] if question else [])
    return pa.array(rows, pa.list_(pa.struct([("size", pa.int32()), ("number", pa.int64()), ("least", pa.int32())])))


def _window_filter(windows: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, of which those are set that the last bits of some window number point to."""
    bit = F.col("number").bitwiseAND(FILTER_BITS - 1)
    words = windows.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast(number & 63 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _find_windows(sizes: list[int], bits: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """For each text, its windows that pass the filter, with their places and words."""
    def find(piece: pa.Array) -> pa.Array:
        read, found = templates(piece), []
        for size in sizes:
            number, at = _numbered(read, size)
            last = number & (FILTER_BITS - 1)
            passed = np.flatnonzero((bits[last >> 6] >> (last & 63)) & 1)
            passed = passed[read.text[at[passed]] == read.text[at[passed] + size - 1]]
            words = read.plain[at[passed][:, None] + np.arange(size)]
            found.append((read.text[at[passed]], number[passed], at[passed], [row.tobytes() for row in words]))
        text, number, at = (np.concatenate([f[i] for f in found]) for i in range(3))
        order = np.argsort(text, kind="stable")
        words = pa.array([w for f in found for w in f[3]], pa.binary()).take(pa.array(order))
        first = np.searchsorted(read.text, text[order])
        rows = pa.StructArray.from_arrays([pa.array(number[order]), pa.array((at[order] - first).astype(np.int32)), words], ["number", "at", "words"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(len(piece) + 1)).astype(np.int32)), rows)
    return by_pieces(find)


def _coverage(items: pa.Array, hits: pa.Array) -> pa.Array:
    """How much of each question stands in the document whose windows are given; 0 if that is no leak."""
    coded = items.dictionary_encode()
    questions = _questions(coded.dictionary)
    flat, ends = hits.flatten(), np.cumsum([0, *hits.value_lengths().to_pylist()]).tolist()
    result = []
    for code, a, b in zip(coded.indices.to_pylist(), ends, ends[1:]):
        question, rows = questions[code], flat.slice(a, b - a)
        number, found = rows.field("number").to_numpy(), rows.field("at").to_numpy().astype(np.int64)
        found -= found.min()
        plain = np.zeros(found.max() + question.size, np.uint64)
        plain[found[:, None] + np.arange(question.size)] = np.frombuffer(b"".join(rows.field("words").to_pylist()), np.uint64).reshape(-1, question.size)
        known, at = _numbered(question, question.size)
        order = np.argsort(known, kind="stable")
        known, at = known[order], at[order]
        lo = np.searchsorted(known, number)
        count = np.searchsorted(known, number, "right") - lo
        entry = np.arange(count.sum()) + np.repeat(lo - np.cumsum(count) + count, count)
        result.append(_best_match(question, at[entry], np.repeat(found, count), plain))
    return pa.array(result, pa.float64())


def _matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of texts and items: doc_id, ``text_key`` (a digest of the text), item_id and coverage.

    Windows of both sides meet in a join by their numbers. A filter of fixed size keeps nearly all
    windows of other texts out of it. What a document shares with one item is then checked together.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text", F.md5("text").alias("item_key")).distinct()
    windows = items.select("item_key", "text").distinct().select("item_key", F.inline(F.arrow_udf(_item_windows, WINDOWS)("text"))).checkpoint()
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())  # WINDOW different ones at most
    if not sizes:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, text_key string, item_id bigint, coverage double")
    find = F.arrow_udf(_find_windows(sizes, _window_filter(windows)), HITS)
    found = docs.select("doc_id", F.md5("text").alias("text_key"), F.inline(find("text")))
    shared = found.join(bounded_broadcast(windows.drop("size"), BROADCAST_WINDOWS), "number").groupBy("doc_id", "text_key", "item_key").agg(
        F.collect_list(F.struct("number", "at", "words")).alias("hits"), F.first("least").alias("least")).where(F.size("hits") >= F.col("least"))
    checked = shared.join(items, "item_key").select("doc_id", "text_key", "item_id", F.arrow_udf(_coverage, "double")("text", "hits").alias("coverage"))
    return checked.where("coverage > 0")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items they contain: doc_id, item_id and ``coverage``.

    An item counts if a place in the document has at least COVERAGE of its template windows and its
    placeholders are filled consistently, or if COPIED_TOKENS of its tokens stand there in a row.
    Items with fewer than LEAST_TOKENS tokens count only word for word, and those with fewer than
    LEAST_WORDS never. Null and empty texts match nothing. Repeated rows give one pair; an empty
    benchmark gives none. Other columns are not read.
    """
    return _matches(docs, benchmark).drop("text_key")


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that contain no benchmark item."""
    leaking = _matches(docs, benchmark).select("text_key").distinct().checkpoint()
    keyed = docs.select(F.struct("*").alias("row"), F.md5("text").alias("text_key"))
    return keyed.join(bounded_broadcast(leaking, BROADCAST_WINDOWS), "text_key", "left_anti").select("row.*")
