"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything runs as Spark expressions, so no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in reporting order. The first four are reported whatever their score.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]

#: Characters of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers as long as their country has them, so that a word after one isn't taken in; other countries up to any length."""
    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{(length - 4) // 4}}}" + (f" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
             for length, codes in IBAN_LENGTHS.items()]
    other = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}+(?: ?[A-Z0-9]{{1,3}}+)?"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


#: A match is the leftmost and longest one; the look-behinds only keep the search from trying
#: again inside a run that has failed already, and possessive repeats keep the matcher's stack flat.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": _iban_pattern(),
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}

#: A text without this string or pattern has no match of the kind, which spares the full search.
NEEDS = {"email": "@", "phone": "+", "ssn": "-"}

#: Words shortly before a match that speak for its kind.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|master|amex|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank|konto",
    "ssn": "ssn|social security",
}
CONTEXT_CHARS = 40

#: Score of a confirmed match before context, which adds 0.1; kinds with a checksum start higher.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.9, "phone": 0.6, "iban": 0.9, "ssn": 0.4}
LEAST_SCORE = 0.5

#: Two code points of equal length in UTF-8; the first marks the ends of matches.
MARK, STAND_IN = "", ""

#: Parts of a text, or spans, that are worked on together; even, so that a block never begins with a match.
BLOCK = 128

SPAN = "struct<start: int, rank: int, end: int, kind: string, score: double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits of a card number add up by the Luhn rule."""
    digits = F.reverse(_digits(match))

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod_97(match: Column) -> Column:
    """Whether an account number, country and check digits moved to its end, leaves 1 modulo 97."""
    text = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4)))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substr(moved, place, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


CHECKS = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
    "card": _luhn,
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
    "iban": _mod_97,
    "ssn": lambda match: F.lit(True),
}


def _spans_of(text: Column, kind: str) -> Column:
    """Confirmed matches of one kind, in text order.

    The text is cut at both ends of each match, so that every second part is a match; their
    summed lengths give the positions. Parts go by blocks, since each span that is added to a list
    copies the list.
    """
    parts = F.split(F.regexp_replace(text, PATTERNS[kind], f"{MARK}$0{MARK}"), MARK)

    def add(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        near = F.lower(F.right(seen["before"], F.lit(CONTEXT_CHARS))).rlike(CONTEXT[kind])
        score = F.lit(SCORES[kind]) + F.when(near, 0.1).otherwise(0.0)
        span = F.struct(seen["at"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), score.alias("score"))
        wanted = F.lit(True) if kind in BASE_KINDS else score >= LEAST_SCORE
        found = F.when(seen["match"] & CHECKS[kind](part) & wanted, F.array_append(seen["found"], span)).otherwise(seen["found"])
        return F.struct(end.alias("at"), (~seen["match"]).alias("match"), part.alias("before"), found.alias("found"))

    def by_blocks(parts: Column) -> Column:
        def block(first: Column) -> Column:
            return F.slice(parts, first + 1, F.lit(BLOCK))

        def place(seen: Column, first: Column) -> Column:
            here = F.struct(seen["at"].alias("at"), first.alias("first"))
            return F.struct((seen["at"] + F.length(F.array_join(block(first), ""))).alias("at"), F.array_append(seen["blocks"], here).alias("blocks"))

        def spans(here: Column) -> Column:
            start = F.struct(here["at"].alias("at"), F.lit(False).alias("match"), F.coalesce(F.get(parts, here["first"] - 1), F.lit("")).alias("before"),
                             F.array().cast(f"array<{SPAN}>").alias("found"))
            return F.aggregate(block(here["first"]), start, add, lambda seen: seen["found"])
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at: int, first: int>>").alias("blocks"))
        places = F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(BLOCK)), start, place, lambda seen: seen["blocks"])
        return F.flatten(F.transform(places, spans))
    return F.transform(F.array(parts), by_blocks)[0]  # as an element, the parts are computed once


def find_spans(text: str) -> Column:
    """All confirmed spans of a text column, by start, then kind.

    Each has its kind, its start and end in code points (end exclusive) and a score. Matches of
    one kind never overlap; those of different kinds may. A null text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = F.when(F.contains(whole, F.lit(MARK)), F.translate(whole, MARK, STAND_IN)).otherwise(whole)
    none = F.array().cast(f"array<{SPAN}>")
    found = [F.when(F.contains(whole, F.lit(NEEDS[kind])), _spans_of(plain, kind)).otherwise(none)
             if kind in NEEDS else _spans_of(plain, kind) for kind in KINDS]
    return F.array_sort(F.flatten(F.array(*found)))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array as ``find_spans`` gives it.

    Null and empty texts have no spans; repeated rows give one result each; other columns of
    ``docs`` are not read.
    """
    return docs.select("doc_id", find_spans("text").alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Of overlapping spans the first gives the label, and the whole stretch goes.
    """
    none = F.array().cast("array<string>")

    def cut_block(done: Column, first: Column) -> Column:
        block = F.slice(spans, first + 1, F.lit(BLOCK))
        end = F.greatest(done["at"], F.array_max(F.transform(block, lambda span: span["end"])))

        def cut(stretch: Column) -> Column:
            def replace(new: Column, span: Column) -> Column:
                gap = F.concat(F.substr(stretch, new["at"] - done["at"] + 1, span["start"] - new["at"]), F.lit("<"), F.upper(span["kind"]), F.lit(">"))
                return F.struct(F.greatest(new["at"], span["end"]).alias("at"),
                                F.when(span["start"] >= new["at"], F.array_append(new["parts"], gap)).otherwise(new["parts"]).alias("parts"))
            return F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("parts")), replace, lambda new: F.array_join(new["parts"], ""))
        stretch = F.substr(text, done["at"] + 1, end - done["at"])
        return F.struct(end.alias("at"), F.array_append(done["parts"], F.transform(F.array(stretch), cut)[0]).alias("parts"))
    blocks = F.sequence(F.lit(0), F.greatest(F.size(spans) - 1, F.lit(0)), F.lit(BLOCK))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none.alias("parts")), cut_block,
                       lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1)))


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``, and ``n_chars`` brought in line if present.

    All rows and columns stay. Texts without personal data, null ones included, stay as they are.
    """
    found = docs.select(F.struct("*").alias("row"), find_spans("text").alias("spans"))
    text = F.when(F.size("spans") > 0, masked(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    new = found.select("row", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return new.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
