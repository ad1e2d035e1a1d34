"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least number among the node and its neighbours.

    With ``larger_only`` this moves the larger neighbours of every node, else the node itself and
    its smaller neighbours.
    """
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    if larger_only:
        moved = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every number in ``links`` (columns a and b): id, and the least id of its component.

    Both kinds of moves alternate until every component is a star around its least number; rounds
    grow with the logarithm of the longest path. Each round is checkpointed. Links of a number to
    itself count for nothing; no links give no rows.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    known = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        known = state
        links = _point_to_least(_point_to_least(links, larger_only=True), larger_only=False).checkpoint()
