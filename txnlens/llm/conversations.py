"""Repair of damaged conversations with the fewest and mildest edits.

A conversation should be turns of user and assistant in alternation, perhaps with a system turn first.
Its rows and the role expected next span a lattice whose arcs are edits with whole-number costs. An
auction finds the cheapest way through: every node has a price, never above the cost of an arc plus the
price behind it. A path is extended along an arc that costs just the difference of prices; where there
is none, the price of its last node rises and the path contracts. In the end all prices are exact
distances, and the arcs that are tight under them are the cheapest edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, RENAME, DELETE, INSERT, LEFT_TRUNCATED = 0, 1, 2, 5, 5

#: What has been written so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow by edit, as the state it leads to.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
COMPLETE = (NOTHING, ASSISTANT)

SPACES = " \t\n\v\f\r"
REPAIRED = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired string"


def _arcs(row: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits at a row in a state, by letter: letter, cost, rows consumed and the state behind it.

    A row is the initial of its role, as a capital if its text is truncated, ``x`` if it has to go, or
    empty behind the last row.
    """
    follows = NEXT[state]
    insert = ("I", INSERT, 0, follows)
    if not row:
        return [insert]
    arcs = [("D", DELETE, 1, state), insert]
    if row != "x":
        extra = LEFT_TRUNCATED if row.isupper() else 0
        kept = INITIALS.get(row.lower())
        if kept == follows or kept == SYSTEM and state == NOTHING:
            arcs.append(("K", KEEP + extra, 1, kept))
        arcs.append(("R", RENAME + extra, 1, follows))
    return arcs


@lru_cache(maxsize=10_000)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """Least cost of repairing a conversation, and the first in order of the cheapest lists of edits.

    ``rows`` has a letter per row, as in :func:`_arcs`. The edits are K for keep, R for another role, D for
    delete and I for insert. Paths start at the last row first, so each ends where prices are exact already,
    and the time grows with the number of rows.
    """
    exact: list[list[int]] = [[0] * 4 for _ in range(len(rows) + 1)]
    for at in range(len(rows), -1, -1):
        row, behind = rows[at:at + 1], exact[at + 1] if at < len(rows) else None
        arcs = [_arcs(row, state) for state in range(4)]
        price = exact[at] = [min(behind) if behind else 0] * 4
        settled = [behind is None and state in COMPLETE for state in range(4)]
        for start in range(4):
            path = [start]
            while not settled[path[-1]]:
                node = path[-1]
                offer, consumed, target = min((cost + (behind if used else price)[to], -used, to) for _, cost, used, to in arcs[node])
                if price[node] < offer:
                    price[node] = offer
                    path = path[:-1] or path
                elif consumed:
                    break
                else:
                    path.append(target)
            for node in path:
                settled[node] = True
    at, state, edits = 0, NOTHING, []
    while at < len(rows) or state not in COMPLETE:
        for letter, cost, used, to in _arcs(rows[at:at + 1], state):
            if exact[at][state] == cost + exact[at + used][to]:
                edits.append(letter)
                at, state = at + used, to
                break
    return exact[0][NOTHING], "".join(edits)


def _rows_of(roles: list[str], texts: list[str]) -> tuple[str, int, int, int]:
    """A letter per row, and how many rows are blank, duplicate and truncated; only the first fault counts."""
    seen, rows, counts = set(), [], [0, 0, 0]
    for role, text in zip(roles, texts):
        last = text.rstrip(SPACES)[-1:]
        if not last:
            counts[0] += 1
            rows.append("x")
        elif (role, text) in seen:
            counts[1] += 1
            rows.append("x")
        else:
            initial = role[:1] if role[:1] in INITIALS else "o"
            is_cut = last not in ".!?"
            counts[2] += is_cut
            rows.append(initial.upper() if is_cut else initial)
        seen.add((role, text))
    return "".join(rows), *counts


def apply_edits(edits: str, roles: list[str], texts: list[str]) -> Iterator[str]:
    """The repaired turns as ``role:text``; inserted ones have no text."""
    at, state = 0, NOTHING
    for letter in edits:
        if letter == "D":
            at += 1
            continue
        state = INITIALS[roles[at][0]] if letter == "K" else NEXT[state]
        yield f"{roles[at] if letter == 'K' else ROLES[state]}:{'' if letter == 'I' else texts[at]}"
        at += letter != "I"


def _repair(conv_id: object, turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    rows, blank, duplicate, truncated = _rows_of(roles, texts)
    cost, edits = cheapest_edits(rows)
    known = {turn for turn in turns if turn is not None}
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (conv_id, max(known) - min(known) + 1 - len(known) if known else 0, blank, duplicate, truncated, illegal, cost, edits,
            "\n".join(apply_edits(edits, roles, texts)))


def _repair_sorted(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repair whole conversations from batches of rows in order; only the last conversation waits for more rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def repaired() -> tuple:
            return _repair(key, *map(list, zip(*held)))
        for batch in batches:
            done = []
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and conv_id != key:
                    done.append(repaired())
                    held = []
                key = conv_id
                held.append(row)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(repaired(), schema)], schema=schema)
    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that make it a proper dialogue.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Rows stand in order of their
    turn, those without one first, those of the same turn by role and text. ``gaps`` counts missing turn
    numbers, ``blank``, ``duplicate`` and ``truncated`` rows by their first fault, ``illegal`` neighbours
    that may not follow each other. ``audit`` lists the edits (see :func:`cheapest_edits`) at a total
    ``cost``; ``repaired`` has a line ``role:text`` per turn. A null role or text counts as one space.
    A conversation is one training example and so is held in memory by itself, whatever the size of the
    table. No rows give no conversations.
    """
    by_turn = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(REPAIRED)])
    return by_turn.mapInArrow(_repair_sorted(to_arrow_schema(schema)), schema)
