"""Connected components of links between ids, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable id) of every id in ``links`` (``a``, ``b``).

    Alternates two steps until all links point at a smallest id: every node hands
    its larger neighbours, then its smaller ones, to its smallest neighbour.  The
    number of rounds grows with the logarithm of the longest chain.  Counts per
    node are combined before the shuffle and a busy node's rows can be split.
    """

    def relink(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a")
        if larger:
            return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        own = least.select("a", F.col("least").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").unionByName(own).distinct()

    # Every link points from its larger id to its smaller one.
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        links = written(relink(relink(links, True), False), "components")
        # Done when no node that is pointed at points on, and none points at two.
        ends = links.select(F.posexplode(F.array("a", "b")).alias("pointed_at", "node"))
        if ends.groupBy("node").agg((F.sum(1 - F.col("pointed_at")) + F.max("pointed_at")).alias("n")).where("n > 1").isEmpty():
            return members(links)


def members(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every id in ``links`` whose ``b`` are all smallest ids."""
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
