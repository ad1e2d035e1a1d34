"""Money trails against a scan in time order; runs of failures against a walk over each bank's payments."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from txnlens.operators import money_trail, outages

START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_money_trail_equals_a_scan_in_time_order(spark, broadcast_rows):
    draw = random.Random(4)
    rows = [(draw.choice([None, *range(60)]), draw.choice([None, *range(60)]), draw.randrange(150), draw.choice([None, 5, 70]),
             draw.choice([None, 0, *[0] * 40, 1]), draw.choice(["SUCCESS"] * 4 + ["FAILED", None])) for _ in range(260)]
    rows += [(1000 + i, 1001 + i, 200 + i, 1, int(i == 0), "SUCCESS") for i in range(8)] + [(1008, 1009, 207, 1, 0, "SUCCESS")]  # a chain that ends within a second
    current = spark.createDataFrame([(a, b, str(START + dt.timedelta(seconds=t)), *rest) for a, b, t, *rest in rows] + [(1, 2, "no time", 3, 1, "SUCCESS")],
                                    "payer_id long, payee_id long, timestamp string, amount_inr long, fraud_flag int, transaction_status string")
    expected = {}
    for t, payments in itertools.groupby(sorted((r for r in rows if r[5] == "SUCCESS" and r[1] is not None), key=lambda r: r[2]), key=lambda r: r[2]):
        for _, payee, _, amount, fraud, _ in [r for r in payments if r[4] == 1 or r[0] in expected]:
            first, n, value, direct = expected.get(payee, (t, 0, 0, False))
            expected[payee] = (first, n + 1, value + (amount or 0), direct or fraud == 1)
    got = {r[0]: ((r[1] - START).total_seconds(), *r[2:]) for r in map(tuple, money_trail.fraud_money_trail(current, broadcast_rows).collect())}
    assert got == expected and 1008 in got and 1009 not in got
    assert money_trail.fraud_money_trail(current.limit(0)).collect() == []


def test_failure_runs_cross_hours_and_days(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["A", "a", "B "]), f"T{i}", START + dt.timedelta(minutes=10 * draw.randrange(900)), draw.choice([None, 5, 9]),
             draw.choice(["FAILED"] * 8 + ["SUCCESS", "PENDING", None])) for i in range(900)]
    current = spark.createDataFrame([(bank, name, str(t), *rest) for bank, name, t, *rest in rows] + [(None, "X", str(START), 1, "FAILED"), ("A", "Y", "no time", 1, "FAILED")],
                                    "sender_bank string, transaction_id string, timestamp string, amount_inr long, transaction_status string")
    expected = set()
    for bank in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == bank), key=lambda r: (r[2], r[1]))
        for failed, run in itertools.groupby(own, key=lambda r: r[4] == "FAILED"):
            if failed:
                run = list(run)
                expected.add((bank, run[0][1], run[0][2], run[-1][2], len(run), sum(r[3] or 0 for r in run)))
    got = [tuple(r) for r in outages.bank_failure_runs(current).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert outages.bank_failure_runs(current.limit(0)).collect() == []
