"""Spans agree with a plain search by Python's expressions; all values are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from txnlens.llm import personal_data

PARTS = ["a", "b.c", "@", "@x.de", "1", "23", ".", "-", " ", "+4", "+1 (0", "4111 1111 1111 1111", "1.2.3.4", "é", "", "_", "%",
         "000", "255", "256", "5", "x@y.z", "0" * 30, "12-3"]


def _digits(text):
    return [int(c) for c in text if c in "0123456789"]


def _luhn(text):
    total = 0
    for i, digit in enumerate(reversed(_digits(text))):
        digit *= 1 + i % 2
        total += digit - 9 * (digit > 9)
    return total % 10 == 0


def _plain_search(text):
    found = []
    for rank, pattern, holds in (
        (0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        (2, r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(m)),
        (3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
    ):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if holds(m[0])]
    return sorted(found)


def test_base_kinds_match_a_plain_search(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(6000)] + ["1" * 30000, "1." * 30000, "+1" + " 2" * 50000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_data.find_spans("text").alias("spans")).collect()
    for row in rows:
        base = [(s["start"], s["rank"], s["end"]) for s in row["spans"] if s["kind"] in personal_data.BASE_KINDS]
        assert base == _plain_search(row["text"]), row["text"]


def test_long_runs_neither_overflow_nor_hang(spark):
    texts = ["a" * 300_000, "a." * 100_000 + "@" + "b." * 100_000, "1" * 300_000, "1-" * 200_000, "AB12 " * 60_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(personal_data.find_spans("text").alias("spans")).collect()
    assert [len(r["spans"]) for r in rows] == [0, 1, 0, 0, 0]


def test_a_log_file_full_of_addresses(spark):
    text = "".join(f"{i} from u{i}@ex.org at 10.0.{i % 300}.7 ok\n" for i in range(20_000))
    found = spark.createDataFrame([(text,)], "text string").select("text", personal_data.find_spans("text").alias("spans"))
    row = found.select("spans", personal_data.masked(F.col("text"), F.col("spans")).alias("text")).first()
    assert [(s["start"], s["rank"], s["end"]) for s in row["spans"]] == _plain_search(text)
    assert row["text"] == "".join(f"{i} from <EMAIL> at {'<IP>' if i % 300 < 256 else f'10.0.{i % 300}.7'} ok\n" for i in range(20_000))


def test_checksum_context_and_masking(spark):
    text = "Account DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00. SSN 078-05-1120, part 078-05-1121. Mail a@b.org now"
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id bigint, text string, n_chars bigint")
    row = personal_data.mask_documents(docs).first()
    assert row["text"] == "Account <IBAN>, not DE88 3704 0044 0532 0130 00. SSN <SSN>, part 078-05-1121. Mail <EMAIL> now"
    assert row["n_chars"] == len(row["text"])


def test_account_numbers_end_where_their_country_ends_them(spark):
    texts = ["Pay AT61 1904 3002 3457 3201 BIC OPSKATWW", "BE68 5390 0754 7034 EUR 500", "ES9121000418450200051332 A", "NO93 8601 1117 947 NOK", "AT61 1904 3002 3457 3201X"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(personal_data.masked(F.col("text"), personal_data.find_spans("text")).alias("text")).collect()
    assert [r["text"] for r in rows] == ["Pay <IBAN> BIC OPSKATWW", "<IBAN> EUR 500", "<IBAN> A", "<IBAN> NOK", texts[4]]


def test_odd_documents(odd_docs, no_docs):
    assert personal_data.personal_data(odd_docs).count() == odd_docs.count()
    masked = personal_data.mask_documents(odd_docs)
    assert masked.columns == odd_docs.columns
    assert sorted(masked.collect(), key=repr) == sorted(odd_docs.collect(), key=repr)
    assert personal_data.mask_documents(no_docs).collect() == []
