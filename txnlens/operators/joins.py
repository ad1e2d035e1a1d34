"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The bound is checked with a limited count (it stops reading after ``max_rows + 1`` rows),
    so a side that unexpectedly grows falls back to a shuffled join instead of overwhelming
    executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_values(rows: DataFrame, values: DataFrame, key: str, crowd: int = 1_000_000) -> DataFrame:
    """Inner join of many ``rows`` with ``values``, which has one row per ``key``, without hot tasks.

    Keys with more than ``crowd`` rows are joined where their rows are. They can only be one in
    ``crowd`` of all rows, so their values are few enough for every task. ``rows`` is read twice and
    should be stored.
    """
    crowded = F.broadcast(rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > crowd).select(key))
    at_hand = F.broadcast(values.join(crowded, key, "left_semi"))
    return rows.join(at_hand, key).unionByName(rows.join(crowded, key, "left_anti").join(values, key))
