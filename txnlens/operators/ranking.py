"""Exact ranks and percentiles of values that no single task could sort."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.session import checkpoint_root


def values_at_ranks(counts: DataFrame, ranks: list[int], slices: int = 1024) -> dict[int, int]:
    """The whole-number values at ``ranks`` (from 0) of rows given as (value, n).

    Each pass cuts the range that a rank can lie in into ``slices`` and keeps the one that holds it, until
    it is a single value. Only the sums of slices come together.
    """
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    ranges = {rank: (low, high, 0) for rank in ranks}
    while any(first < last for first, last, _ in ranges.values()):
        cuts = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(first).cast("long").alias("first"), F.lit(last).cast("long").alias("last"),
                                  F.lit(-(-(last - first + 1) // slices)).cast("long").alias("width"))
                         for rank, (first, last, _) in ranges.items() if first < last])
        inside = counts.select("value", "n", F.explode(cuts).alias("cut")).where("value between cut.first and cut.last")
        sums = inside.groupBy("cut.rank", F.expr("(cast(value as decimal(38, 0)) - cut.first) div cut.width").alias("slice")).agg(F.sum("n").alias("n")).orderBy("rank", "slice").collect()
        open_ranks = {rank: ranges[rank] for rank in {r["rank"] for r in sums}}
        for rank, (first, last, before) in open_ranks.items():
            width = -(-(last - first + 1) // slices)
            for r in sums:
                if r["rank"] == rank:
                    if before + r["n"] > rank:
                        start = first + r["slice"] * width
                        ranges[rank] = (start, min(start + width - 1, last), before)
                        break
                    before += r["n"]
    return {rank: first for rank, (first, _, _) in ranges.items()}


def exact_percentiles(df: DataFrame, column: str, levels: list[float]) -> list[float | None]:
    """Continuous percentiles of a whole-number column, nulls left out; None for each level without any value."""
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("value")).agg(F.count("*").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return [None] * len(levels)
    places = [level * (total - 1) for level in levels]
    found = values_at_ranks(counts, sorted({rank for place in places for rank in (math.floor(place), math.ceil(place))}))
    return [float(found[math.floor(p)] + (found[math.ceil(p)] - found[math.floor(p)]) * (p - math.floor(p))) for p in places]


def rows_below(df: DataFrame, column: str, blocks: int = 1000) -> DataFrame:
    """(column, below): for every different value, how many rows have a smaller one.

    The values are cut into ranges with about as many rows each, which are summed apart from each other.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("_n")).checkpoint()
    cuts = counts.agg(F.percentile_approx(F.col(column).cast("double"), [i / blocks for i in range(1, blocks)], 10 * blocks)).first()[0]
    splits = [-math.inf, *sorted(set(cuts or [0.0])), math.inf]
    placed = Bucketizer(splits=splits, inputCol="_value", outputCol="_block").transform(counts.withColumn("_value", F.col(column).cast("double")))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_block").agg(F.sum("_n").alias("_n")).select("_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_block").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0))).join(F.broadcast(offsets), "_block").select(
        column, (F.col("_inside") + F.col("_before")).alias("below"))
