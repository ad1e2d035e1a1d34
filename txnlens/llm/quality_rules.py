"""Quality rules as a ledger of bits.

Every rule is evaluated once per document. The ledger keeps what was measured and one bit per
failed rule, so that any later policy (a named set of rules) and the effect of leaving a rule
out come from the bits alone, without reading the texts again.
"""

from __future__ import annotations

import unicodedata
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import by_pieces, flat_text

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower", "n_lines",
            "n_other_upper", "n_other_letters", "n_unspaced")
MEASURES_TYPE = f"struct<{', '.join(f'{m}: bigint' for m in MEASURES)}>"

#: Rules in bit order: a new rule goes to the end, so that stored bits keep their meaning.
#: In scripts without spaces between words, two letters count as a word.
RULES = {
    "too_short": "2 * n_words + n_unspaced < 100",
    "repeats_itself": "100 * n_repeat_words > 50 * n_words",
    "symbols_for_words": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * (n_upper + n_other_upper) > n_upper + n_lower + n_other_letters",
    "odd_word_length": "word_chars < 2 * n_words or 2 * word_chars > 15 * (2 * n_words + n_unspaced)",
    "few_spaced_words": "n_words < 50",
}

#: Versioned policies: a document is rejected if it fails one of the rules. ``base`` counts words by
#: their spaces in any script, so it rejects most texts of scripts without them; ``web-1`` does not.
POLICIES = {
    "base": ("repeats_itself", "few_spaced_words"),
    "web-1": ("too_short", "repeats_itself", "symbols_for_words", "repeated_lines", "shouting", "odd_word_length"),
}

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
LOWER = np.isin(np.arange(256), np.arange(97, 123))
LEADING = (np.arange(256) & 0xC0) != 0x80

#: Scripts that put no spaces between words: South-East Asian ones and Tibetan, kana, Han and Yi.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x3005, 0x3007), (0x3040, 0x30FF),
            (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
            (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF))


@cache
def _letters() -> np.ndarray:
    """For each code point up to the last letter: bit 1 for a capital, 2 for a letter, 4 for a letter of a script without spaces."""
    kinds = np.array([3 if c in ("Lu", "Lt") else 2 if c[0] == "L" else 0 for c in map(unicodedata.category, map(chr, range(0x40000)))], np.uint8)
    for first, last in UNSPACED:
        kinds[first:last + 1] |= (kinds[first:last + 1] & 2) << 1
    return kinds


def _other_letters(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text, letters beyond A to Z: capitals, all, and those of scripts without spaces."""
    at = np.flatnonzero(data >= 0xC0)
    if not len(at):
        return [np.zeros(len(offsets) - 1, np.int64)] * 3
    lead = data[at].astype(np.int32)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[np.minimum(at[more] + k, len(data) - 1)] & 0x3F
    kind = np.where(code < 0x40000, _letters()[np.minimum(code, 0x3FFFF)], 0)
    ends = np.searchsorted(at, offsets)
    totals = [np.concatenate([[0], np.cumsum(kind & bit != 0)]) for bit in (1, 2, 4)]
    return [total[ends[1:]] - total[ends[:-1]] for total in totals]


def _repeated_words(codes: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Words per document that lie in a window of three words found twice or more in it."""
    if len(codes) < 3:
        return np.zeros(n_docs, np.int64)
    first = np.flatnonzero(doc[:-2] == doc[2:])
    width = int(codes.max()) + 1
    pair = pd.factorize(codes[:-1] * width + codes[1:])[0]
    window = pd.factorize(pair[first] * width + codes[first + 2])[0]
    own = pd.factorize(window * n_docs + doc[first])[0]
    again = first[np.bincount(own)[own] > 1]
    covered = np.zeros(len(codes), bool)
    for k in range(3):
        covered[again + k] = True
    return np.bincount(doc[covered], minlength=n_docs)


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word: those equal to an earlier one, and all."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines)), len(lines)


def measure_texts(column: pa.Array) -> pa.Array:
    """The figures in ``MEASURES`` for each text; a null text has no words."""
    data, offsets = flat_text(column)
    n = len(column)
    words: list[bytes] = []
    n_words = np.zeros(n, np.int64)
    lines = np.zeros((n, 2), np.int64)
    raw = data.tobytes()
    for i in range(n):
        text = raw[offsets[i]:offsets[i + 1]]
        own = text.split()
        n_words[i] = len(own)
        words += own
        lines[i] = _repeated_lines(text)

    def count(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[data])])
        return total[offsets[1:]] - total[offsets[:-1]]

    codes = pd.factorize(np.array(words, dtype=object))[0] if words else np.zeros(0, np.int64)
    columns = (n_words, count(LEADING & ~SPACES), count(SYMBOLS), lines[:, 0],
               _repeated_words(codes.astype(np.int64), np.repeat(np.arange(n), n_words), n),
               count(UPPER), count(LOWER), lines[:, 1], *_other_letters(data, offsets))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def measure(text: str) -> Column:
    """The measurements of a text column, as one struct."""
    return F.arrow_udf(by_pieces(measure_texts), MEASURES_TYPE)(text)


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def failure_bits(measures: str) -> Column:
    """One bit per failed rule, from a struct column that holds the measurements."""
    return reduce(Column.bitwiseOR, [
        F.when(F.expr(_inside(measures, rule)), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        for bit, rule in enumerate(RULES.values())])


def _inside(measures: str, rule: str) -> str:
    for name in MEASURES:
        rule = rule.replace(name, f"{measures}.{name}")
    return rule


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements and ``failures``, the bits of failed rules.

    Null and empty texts measure zero and so fail ``too_short``. Repeated rows stay, one result
    each. Other columns of ``docs`` are not read.
    """
    measured = docs.select("doc_id", measure("text").alias("m"))
    return measured.select("doc_id", "m.*", failure_bits("m").alias("failures"))


def apply_policy(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failures").bitwiseAND(policy_mask(policy)) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that no other rule rejects.

    The second figure is what the policy would keep in addition without the rule. One pass over
    the bits; an empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    rows = []
    for bit, rule in enumerate(RULES):
        if mask >> bit & 1:
            failed = F.col("failures").bitwiseAND(mask)
            rows.append(F.struct(F.lit(rule).alias("rule"),
                                 F.count_if(failed.bitwiseAND(1 << bit) != 0).alias("n_failed"),
                                 F.count_if(failed == (1 << bit)).alias("n_only")))
    return ledger.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))


def keep_good(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text passes the policy."""
    row = docs.select(F.struct("*").alias("row"), measure("text").alias("m"))
    return row.withColumn("failures", failure_bits("m")).where(apply_policy(policy)).select("row.*")
