"""Repair of small conversations; all of them are made up for the test."""

from __future__ import annotations

import itertools
import random

from txnlens.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, audit int"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def _roles(rows, edits):
    """Initials that a list of edits leaves, and its cost; None if it doesn't fit the rows."""
    out, cost, at = "", 0, 0
    for edit in edits:
        cost += COSTS[edit]
        if edit == "I":
            out += "a" if out.endswith("u") else "u"
            continue
        if at == len(rows) or edit in "KR" and rows[at] == "x":
            return None
        if edit in "KR":
            cost += 5 * rows[at].isupper()
            out += rows[at].lower() if edit == "K" else "a" if out.endswith("u") else "u"
        at += 1
    body = out[out.startswith("s"):]
    return cost if at == len(rows) and len(body) % 2 == 0 and body == "ua" * (len(body) // 2) and out != "s" else None


def test_edits_are_the_cheapest_and_first_of_all():
    for n in range(5):
        for rows in itertools.product("suaoxUA", repeat=n):
            tried = ((_roles(rows, edits), "".join(edits)) for more in range(2) for edits in itertools.product("DIKR", repeat=n + more))
            best = min((t for t in tried if t[0] is not None))
            assert conversations.cheapest_edits("".join(rows)) == best, rows


def test_long_conversations_take_time_in_proportion():
    draw = random.Random(3)
    cost, edits = conversations.cheapest_edits("".join(draw.choice("uaaUxso") for _ in range(20_000)))
    assert 0 < cost < 100_000 and len(edits) >= 20_000


def test_faults_and_repair(spark):
    rows = [(1, None, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", " \t"), (1, 4, "assistant", "Hello!"), (1, 4, "assistant", "Hello!"),
            (1, 5, "user", "Bye"), (2, 7, None, None), (3, 0, "tool", "42."), (3, 1, "assistant", "So 42. ")]
    table = spark.createDataFrame([(*r, "c", 1) for r in rows], SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_conversations(table).collect()}
    assert got == {
        1: (1, 1, 1, 1, 2, 6, "KKDKDD", "system:Be kind.\nuser:Hi?\nassistant:Hello!"),
        2: (0, 1, 0, 0, 0, 2, "D", ""),
        3: (0, 0, 0, 0, 1, 1, "RK", "user:42.\nassistant:So 42. "),
    }
    assert conversations.repair_conversations(table.limit(0)).collect() == []
