"""Language of texts, also of their parts: scripts narrow the choice, then the best path over
per-word scores, with a penalty for each switch, labels the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import flat_text, pieces

#: Letter triples are counted in this many hashed buckets, so a model has a fixed size per language.
BUCKETS = 1 << 15
#: What a change of language between two words must gain, in log likelihood.
SWITCH_PENALTY = 12.0
#: A script counts as one of a language if it has this share of the language's words.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
#: Bytes of text whose letters are held at a time.
PIECE_BYTES = 1 << 20

#: First code point of each stretch of letters, and its script.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0700, "other"), (0x0750, "arabic"), (0x0780, "other"), (0x08A0, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1780, "khmer"), (0x1800, "mongolian"),
    (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"),
    (0xFB13, "other"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"),
    (0x20000, "han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_CODES = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Log probability of each bucket in each language.
    scores: np.ndarray
    #: For each script, which languages are written in it.
    candidates: np.ndarray


@dataclass(frozen=True)
class Letters:
    """The letters of some texts as hashed triples, and the words they form: first letter, script, place and text."""
    bucket: np.ndarray
    word_start: np.ndarray
    script: np.ndarray
    #: First and last code point of each word in its text, end exclusive, and its text.
    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray


def split_letters(column: pa.Array) -> Letters:
    """Read the words, runs of letters, of each text in lower case. A null text has none."""
    data, offsets = flat_text(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")))
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    is_letter = LETTERS[chars]
    first, last = is_letter.copy(), is_letter.copy()
    first[1:] &= ~is_letter[:-1]
    last[:-1] &= ~is_letter[1:]
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(chars))]
    first[inner] = is_letter[inner]
    last[inner - 1] = is_letter[inner - 1]
    before, after = np.zeros_like(chars), np.zeros_like(chars)
    before[1:], after[:-1] = chars[:-1], chars[1:]
    before[first] = after[last] = 0
    mixed = (before * np.uint32(0x9E3779B1) ^ chars * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35) ^ after * np.uint32(0x27D4EB2F)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    at = np.flatnonzero(is_letter)
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(bounds, begin, side="right") - 1
    script = SCRIPT_CODES[np.searchsorted(SCRIPT_STARTS, chars[begin], side="right") - 1]
    return Letters((mixed[at] >> np.uint32(17)).astype(np.int32), np.searchsorted(at, begin), script, begin - bounds[text], end - bounds[text], text)


def _count_letters(languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: how many letters of each bucket, and behind the buckets words of each script, a language has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = BUCKETS + len(SCRIPT_NAMES)
        total = np.zeros(len(languages) * size, np.int64)
        for batch in batches:
            code = pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type)).to_numpy()
            done = 0
            for piece in pieces(batch["text"], PIECE_BYTES):
                own = code[done:done + len(piece)].astype(np.int64)
                done += len(piece)
                letters = split_letters(piece)
                language = own[letters.text]
                total += np.bincount(language * size + BUCKETS + letters.script, minlength=len(total))
                language = np.repeat(language, np.diff(np.append(letters.word_start, len(letters.bucket))))
                total += np.bincount(language * size + letters.bucket, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "n"])
    return run


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of all given rows; rows without either are left out.

    What reaches the driver is one count per bucket and language, whatever the size of the input.
    """
    known = texts.where("lang is not null and text is not null").select("text", "lang")
    languages = sorted(row["lang"] for row in known.select("lang").distinct().collect())
    size = BUCKETS + len(SCRIPT_NAMES)
    counts = np.zeros(max(1, len(languages)) * size)
    if languages:
        cells = known.mapInArrow(_count_letters(languages), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape(-1, size)[:len(languages)]
    triples, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)).T.astype(np.float32).copy(),
                         (scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)).T.copy())


def word_scores(letters: Letters, model: LanguageModel) -> np.ndarray:
    """Log likelihood of each word in each language; a language not written in its script is out.

    A word in a script that no language uses speaks for none of them.
    """
    if not len(letters.word_start):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = np.add.reduceat(model.scores[letters.bucket], letters.word_start, axis=0)
    fits = model.candidates[letters.script]
    scores = np.where(fits, scores, np.float32(-1e6))
    scores[~fits.any(axis=1)] = 0
    return scores


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path through each text; all texts advance together."""
    n_languages = scores.shape[1]
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    reached = np.zeros((len(counts), n_languages), np.float64)
    came_from = np.zeros(scores.shape, np.int16)
    stay = np.arange(n_languages)
    for t, m in enumerate(active.tolist()):
        now, rows = reached[:m], starts[:m] + t
        best = now.argmax(axis=1)
        switched = now[np.arange(m), best][:, None] - penalty
        came_from[rows] = np.where(now >= switched, stay, best[:, None])
        np.maximum(now, switched, out=now)
        now += scores[rows]
    state, label = reached.argmax(axis=1), np.zeros(len(scores), np.int64)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        rows = starts[:m] + t
        label[rows] = state[:m]
        state[:m] = came_from[rows, state[:m]]
    return label


LABELLED = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


def _label(model: LanguageModel) -> Callable[[pa.Array], pa.Array]:
    def run(column: pa.Array) -> pa.Array:
        n, names = len(column), pa.array([*model.languages, UNKNOWN])
        words, done = [], 0
        for piece in pieces(column, PIECE_BYTES):  # of the letters, only the scores of their words stay
            letters = split_letters(piece)
            words.append((letters.text + done, letters.begin.astype(np.int32), letters.end.astype(np.int32), word_scores(letters, model)))
            done += len(piece)
        text, begin, end, scores = (np.concatenate(x) for x in zip(*words))
        if model.languages:
            label = best_path(scores, np.bincount(text, minlength=n))
        else:
            label = np.zeros(len(text), np.int64)
        width = max(1, len(model.languages))
        share = np.bincount(text * width + label, end - begin, n * width).reshape(n, width)
        total = share.sum(axis=1)
        main = np.where((total > 0) & bool(model.languages), share.argmax(axis=1), len(model.languages))
        score = np.divide(share.max(axis=1), total, out=np.zeros(n), where=(total > 0) & bool(model.languages))
        new = np.append(True, (text[1:] != text[:-1]) | (label[1:] != label[:-1]))[:len(text)]
        stops = np.append(new[1:], True)[:len(text)]
        spans = pa.StructArray.from_arrays([pa.array(begin[new], pa.int32()), pa.array(end[stops], pa.int32()), names.take(pa.array(label[new]))],
                                           names=["start", "end", "lang"])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=n))])
        return pa.StructArray.from_arrays([names.take(pa.array(main)), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
                                          names=["lang", "score", "spans"])
    return run


def label_languages(text: str, model: LanguageModel) -> Column:
    """For a text column: main language, its share of the letters, and the span of each language.

    A text without letters, null included, is ``und`` with score 0 and no spans; so is any text
    under a model that has learned nothing. Ties go to the language first in alphabetical order.
    """
    return F.arrow_udf(_label(model), LABELLED)(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, ``lang``, ``score`` and ``spans``; other columns are not read."""
    return docs.select("doc_id", label_languages("text", model).alias("found")).select("doc_id", "found.*")
