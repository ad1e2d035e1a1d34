"""Partner lines with long quoted fields, odd amounts and times; all values are made up for the test."""

from __future__ import annotations

import contextlib
import io

from txnlens.sources import feed

HEADER = "Transaction ID,Timestamp,Amount (INR),Sender_State"


def test_odd_lines(spark):
    long = "x, " * 40_000
    lines = [
        HEADER,
        f'A,2024-01-02 03:04:05,"1,200","{long}"',
        'B,2024-01-02 03:04:05\n,NaN,"say ""hi, you"""',
        "C,2024-01-02 03:04:05,99999999999999999999,Goa",
        "D,2024-01-02 03:04:05,nan,Goa",
        "E,2024-01-02 03:04:05,,Goa",
        "E,2024-01-02 03:04:05,,Goa",
        "F,2024-01-02 03:04:05,5",
        " ",
    ]
    table = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no int, line string")
    rows = {r["line_no"]: r for r in feed.parse_feed(table).collect()}
    assert [(n, r["transaction_id"], r["amount_inr"]) for n, r in sorted(rows.items())] == [(2, "A", 1200), (3, "B", None), (6, "E", None)]
    assert rows[2]["sender_state"] == long and rows[3]["sender_state"] == 'say "hi, you"'
    assert rows[3]["timestamp"] is None and rows[2]["timestamp"] is not None
    reasons = {r["line_no"]: r["reason"] for r in feed.quarantine(table).collect()}
    assert reasons == {4: "bad_amount", 5: "bad_amount", 7: "repeat", 8: "field_count"}


def test_lines_are_dealt_by_file_once(spark):
    table = spark.createDataFrame([], "source_file string, line_no int, line string")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        feed.classify_lines(table).explain()
    assert plan.getvalue().count("Exchange hashpartitioning") <= 1
