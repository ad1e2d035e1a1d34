"""Groups of linked accounts against union-find; a payer's history with and without busy payers."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from txnlens.operators import history, linked


def _groups(uses):
    """The least payer of each payer's group, by union-find over (payer, device) pairs."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for payer, device in uses:
        find(("p", payer))
        if device is not None:
            a, b = find(("p", payer)), find(("d", device))
            parent[a] = b
    least = {}
    for payer, _ in uses:
        root = find(("p", payer))
        least[root] = min(least.get(root, payer), payer)
    return {payer: least[find(("p", payer))] for payer, _ in uses}


@pytest.mark.parametrize("crowd", [1_000_000, 3])
def test_groups_equal_union_find(spark, crowd):
    draw = random.Random(crowd)
    rows = [(f"T{i}", draw.randrange(-40, 400), int(draw.random() < 0.1), draw.choice([None, *range(300), *[7] * 30])) for i in range(700)]
    rows += [(f"C{i}", 1000 + (i + 1) // 2, 0, 5000 + i // 2) for i in range(200)]  # a long chain
    current = spark.createDataFrame([r[:3] for r in rows], "transaction_id string, payer_id bigint, fraud_flag int")
    devices = spark.createDataFrame([(r[0], r[3]) for r in rows[::-1]] + [("unknown", 7)], "transaction_id string, device_id bigint")
    groups = _groups([(r[1], r[3]) for r in rows])
    members, fraud = Counter(groups.values()), Counter()
    used = {}
    for _, payer, flag, device in rows:
        fraud[groups[payer]] += flag
        if device is not None:
            used.setdefault(groups[payer], set()).add(device)
    expected = {(p, g, members[g], len(used.get(g, ())), fraud[g]) for p, g in groups.items()}
    got = [tuple(r) for r in linked.linked_accounts(current, devices, crowd).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert linked.linked_accounts(current.limit(0), devices, crowd).collect() == []


@pytest.mark.parametrize("busy", [1_000_000, 5])
def test_history_is_strictly_earlier(spark, busy):
    draw = random.Random(2)
    rows = [(f"T{i}", draw.choice([1, 1, 1, 2, 3]), f"2024-03-0{draw.randint(1, 5)} {draw.choice(['09', '10'])}:00:0{draw.randint(0, 9)}",
             draw.choice([None, 0, 50, 200]), draw.choice([None, 1, 2, 3])) for i in range(150)] + [("X", 1, "no time", 5, 1)]
    current = spark.createDataFrame([r[:4] for r in rows], "transaction_id string, payer_id bigint, timestamp string, amount_inr bigint")
    devices = spark.createDataFrame([(r[0], r[4]) for r in rows], "transaction_id string, device_id bigint")
    expected = {}
    for name, payer, time, amount, device in rows[:-1]:
        past = [r for r in rows[:-1] if r[1] == payer and r[2] < time]
        amounts = [r[3] for r in past if r[3] is not None]
        mean = sum(amounts) / len(amounts) if amounts else 0
        expected[name] = (payer, len(past), amount / mean if mean and amount is not None else None,
                          None if device is None else device not in [r[4] for r in past], sum(r[2][11:13] == time[11:13] for r in past) / len(past) if past else None)
    got = {r[0]: tuple(r)[1:] for r in history.payer_history_features(current, devices, busy).collect()}
    assert got.keys() == expected.keys()
    for name, row in expected.items():
        assert got[name] == pytest.approx(row), name
