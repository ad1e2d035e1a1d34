"""Current state of each transaction: the latest delivered record per ``transaction_id``.

Records can be re-delivered (exact copies) and re-sent with a later ``ingested_at`` and
possibly another status; the latest arrival is the current state.  Copies that agree on
``(transaction_id, ingested_at)`` are identical, so keeping any one of them is exact.

Plan: ``row_number() over (partition by transaction_id order by ingested_at desc) = 1``.
Spark plans this with a partial per-key limit before the shuffle (``WindowGroupLimit``),
so only one row per key and map task crosses the network, and column pruning reaches the
Parquet scan: a query that needs three columns shuffles only those.  Keys hold a handful
of rows each, so the hash partitioning on ``transaction_id`` has no hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "transaction_id", order: str = "ingested_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` value."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def current_transactions(raw: DataFrame) -> DataFrame:
    """Current rows R of the landed table: one row per transaction, its latest arrival."""
    return latest_per_key(raw, "transaction_id", "ingested_at")
