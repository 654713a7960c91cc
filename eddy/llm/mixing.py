"""Mixing: documents of several sources put in one order that keeps every source near its target weight.

Each source's documents form blocks of equal size. Time runs in slots of one block. A source with
weight w should have had w * t blocks by slot t, so its block k is released at slot
floor(k / w) and due before slot ceil((k + 1) / w). In every slot the released block with the
earliest deadline goes next. All blocks then meet their deadlines, which keeps every source less than
one block from its target at any time (a Pfair schedule).

Weights are whole shares of a round of slots, so the schedule repeats round after round. It is worked out
for one round, and every document finds its slot from its own block number.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.sources import read_table

#: Slots in a round; a source gets at least one of them.
ROUND = 1000
BLOCK_CHARS = 1 << 16
#: Target weights are the sources' sizes to this power: below 1, small sources count for more.
EXPONENT = 0.7


def shares(weights: dict[str | None, float], slots: int = ROUND) -> dict[str | None, int]:
    """Whole numbers in proportion to the weights that add up to ``slots``, or to the number of weights if that is more."""
    total = sum(weights.values())
    exact = {name: max(weight / total * slots, 1.0) for name, weight in weights.items()}
    # What the least shares of one take comes out of the others.
    spare, above = max(slots - len(exact), 0), sum(x - 1 for x in exact.values())
    exact = {name: 1 + (x - 1) * spare / above if above else 1.0 for name, x in exact.items()}
    whole = {name: int(x) for name, x in exact.items()}
    by_rest = sorted(exact, key=lambda name: (whole[name] - exact[name], str(name)))
    for name in by_rest[:max(slots - sum(whole.values()), 0)]:
        whole[name] += 1
    return whole


def schedule(share: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """Source, block and slot of every block of one round."""
    slots = sum(share.values())
    released: list[list[tuple[int, str, int, str | None]]] = [[] for _ in range(slots)]
    for name, n in share.items():
        for k in range(n):
            released[k * slots // n].append((-(-(k + 1) * slots // n), str(name), k, name))
    waiting: list[tuple[int, str, int, str | None]] = []
    placed = []
    for slot in range(slots):
        for block in released[slot]:
            heapq.heappush(waiting, block)
        _, _, k, name = heapq.heappop(waiting)
        placed.append((name, k, slot))
    return placed


def size_weights(docs: DataFrame, exponent: float = EXPONENT) -> dict[str | None, float]:
    """A weight for every source of ``docs`` (source, text): its number of characters to the power ``exponent``."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("long")).alias("size")).collect()
    return {row["source"]: max(row["size"], 1) ** exponent for row in sizes}


def mix(docs: DataFrame, weights: dict[str | None, float], size: Column, block_size: int = BLOCK_CHARS) -> DataFrame:
    """Add ``block``, ``slot`` and ``offset`` to documents (doc_id, source, ...); ascending slot and offset are the mixed order.

    A document belongs to the block in which it starts, by the ``size`` of those before it; within a source the order
    follows a hash of the id. Columns of the three new names are replaced. While no source has run out, all keep to their
    target weights; later their slots stay empty, so the others keep their proportions. A null source is a source
    of its own, and a null size counts as 0. Documents whose source has no weight are not allowed.
    """
    spark, share = docs.sparkSession, shares(weights)
    # Sizes are summed up over ranges of the order, then within each range: both are about as long.
    bits = max(docs.count().bit_length() // 2, 1)
    # A struct is never null, so it can be joined on.
    keyed = docs.withColumns({"_source": F.struct("source"), "_order": F.xxhash64("doc_id"), "_size": F.coalesce(size, F.lit(0)).cast("long")})
    keyed = keyed.withColumn("_range", F.shiftright("_order", 64 - bits))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (keyed.groupBy("_source", "_range").agg(F.sum("_size").alias("_sum"))
              .select("_source", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_source", "_range").orderBy("_order", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("_size").over(inside), F.lit(0))
    rows = [((name,), turn, slot, share[name]) for name, turn, slot in schedule(share)]
    # One row per slot of a round, so it may be broadcast.
    turns = F.broadcast(spark.createDataFrame(rows, "_source struct<source: string>, _turn long, _slot long, _share long"))
    first = turns.filter("_turn = 0").select("_source", "_share")
    block = F.expr(f"_start div {block_size}")
    return (
        keyed.join(before, ["_source", "_range"]).withColumn("_start", start)
        .join(F.broadcast(first), "_source").withColumns({"block": block, "offset": F.col("_start") % block_size})
        .withColumn("_turn", F.col("block") % F.col("_share"))
        .join(turns.drop("_share"), ["_source", "_turn"])
        .withColumn("slot", F.expr(f"block div _share * {len(rows)} + _slot"))
        .drop("_source", "_order", "_size", "_range", "_before", "_start", "_share", "_turn", "_slot")
    )


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources by their damped sizes."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", F.length("text").cast("long").alias("chars"))
    return mix(sized, size_weights(docs), F.col("chars")).select("doc_id", "source", "chars", "block", "slot", "offset")
