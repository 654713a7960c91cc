"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.sinks.tables import write_table


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.filter("high != low").distinct()


def components(links: DataFrame, path: str) -> DataFrame:
    """``node, root`` for every linked node (high, low with low < high); the root is its component's least node, which is left out.

    Each turn links every node's higher neighbours, then its lower ones, to its least neighbour. Components become stars
    in a number of turns that grows with the logarithm of their size. A node with many neighbours only passes through counts
    and joins, which Spark can split. Tables are written under ``path``; the result reads the last one.
    """
    turn = 0
    stars = write_table(_distinct_links(links.select("high", "low")), f"{path}/0")
    # In a star, no node is high in one link and low in another, nor high in two.
    while stars.join(stars.select(F.col("low").alias("high")), "high", "left_semi").limit(1).count() or \
            stars.groupBy("high").count().filter("count > 1").limit(1).count():
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
        least = write_table(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), f"{path}/{turn}-least")
        large = _distinct_links(both.join(least, "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")))
        large = write_table(large, f"{path}/{turn}-large")
        least = write_table(large.groupBy("high").agg(F.min("low").alias("least")), f"{path}/{turn}-small")
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        turn += 1
        stars = write_table(_distinct_links(small.union(least.select("high", "least"))), f"{path}/{turn}")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
