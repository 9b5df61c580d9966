"""Connected components of a graph given as links, by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paddock.llm.text import settled


def _larger(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the least node it knows of."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _smaller(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").where("b != least").select(F.col("b").alias("a"), "least")
            .union(least).toDF("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``a``, ``b``: every node that has a link to another, and the least node
    of its component (which has no row itself).

    Alternates the two steps until nothing changes, which takes a number of
    rounds that grows with the logarithm of the longest chain. Each round is
    written to the checkpoint folder. No node's neighbours meet in one task:
    groups are only summed up by their least member and joined.
    """
    now = settled(links.toDF("a", "b").where("a != b").distinct())
    state = None
    while True:
        now = settled(_smaller(_larger(now)))
        found = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                        F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state:
            return now
        state = found
