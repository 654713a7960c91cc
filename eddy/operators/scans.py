"""Ordered scans (running sums, row numbers, running maxima) in two levels.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, which stalls when one key holds a large share of the data. Here the
order is cut into chunks (``chunk`` is a column that never falls as the order
rises, such as ``seq div 65536``): each (key, chunk) is scanned on its own,
the per-chunk totals are prefix-summed over the small chunk table, and each
row adds its chunk's carry. The big data is shuffled once, on (key, chunk);
the chunk table has one row per (key, chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one order column per chunk: bounds the work of one window task.
DEFAULT_CHUNK = 1 << 16
# Rows without an order value come first.
NO_CHUNK = -(1 << 62)


def offset_chunk(order: str | Column, size: int = DEFAULT_CHUNK) -> Column:
    """Chunk of a numeric, non-falling order column: ``floor(order / size)``."""
    order = F.col(order) if isinstance(order, str) else order
    return F.floor(order / F.lit(size)).cast("bigint")


def running_sums(df: DataFrame, keys: list[str], order: list[str | Column], chunk: Column,
                 measures: dict[str, Column], seeds: DataFrame | None = None, with_totals: bool = False,
                 tasks: int | None = None) -> DataFrame:
    """Add, per key, the running sum of each measure through the current row.

    ``measures`` maps an output name to a per-row numeric expression that is
    never null (wrap nullable values in ``coalesce``). Order columns must give
    a total order within a key. ``seeds`` has at most one row per key, with sums of rows before
    ``df`` in columns named like the measures. ``with_totals`` adds the sum over
    all rows of the key as ``<name>_total``, seeds included. With ``tasks``, rows are
    dealt to that many tasks rather than to the session's shuffle partitions.

    Chunk totals are aggregated map-side straight from the input, prefix-summed
    per key over the chunk table, joined back on (key, chunk), and a single
    window pass adds the running sum inside the chunk.
    """
    # Structs of equal fields are equal even where fields are null, so a plain join finds null
    # keys too, and the window below can use the join's partitioning.
    base = df.withColumn("_key", F.struct(*keys)).withColumn("_chunk", F.coalesce(chunk, F.lit(NO_CHUNK)))
    for name, expr in measures.items():
        base = base.withColumn(f"_m_{name}", expr)
    chunks = base.groupBy("_key", "_chunk").agg(*[F.sum(f"_m_{n}").alias(f"_c_{n}") for n in measures])
    if seeds is None:
        seeded = chunks.withColumns({f"_s_{n}": F.lit(0) for n in measures})
    else:
        start = seeds.select(F.struct(*keys).alias("_key"), *[F.col(n).alias(f"_s_{n}") for n in measures])
        seeded = chunks.join(start, "_key", "left").fillna(0, [f"_s_{n}" for n in measures])
    of_key = Window.partitionBy("_key")
    before = of_key.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = seeded.select(
        F.col("_key").alias("_k"), F.col("_chunk").alias("_k_chunk"),
        *[(F.coalesce(F.sum(f"_c_{n}").over(before), F.lit(0)) + F.col(f"_s_{n}")).alias(f"_carry_{n}") for n in measures],
        *[(F.sum(f"_c_{n}").over(of_key) + F.col(f"_s_{n}")).alias(f"{n}_total") for n in measures if with_totals],
    )
    if tasks:
        base = base.repartition(tasks, "_key", "_chunk")
    joined = base.join(carry, (F.col("_key") == F.col("_k")) & (F.col("_chunk") == F.col("_k_chunk")))
    inner_w = (Window.partitionBy("_key", "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        *df.columns,
        *[(F.col(f"_carry_{n}") + F.sum(f"_m_{n}").over(inner_w)).alias(n) for n in measures],
        *[f"{n}_total" for n in measures if with_totals],
    )


def row_numbers(df: DataFrame, keys: list[str], order: list[str | Column], chunk: Column,
                name: str = "rn", seeds: DataFrame | None = None, with_totals: bool = False,
                tasks: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... per key in order (a two-level ``row_number``)."""
    return running_sums(df, keys, order, chunk, {name: F.lit(1).cast("bigint")}, seeds, with_totals, tasks)


def with_previous(df: DataFrame, keys: list[str], order: list[str], chunk: Column, columns: list[str], name: str) -> DataFrame:
    """Add ``name``: a struct of ``columns`` from the key's row just before; null on its first row.

    Like :func:`running_sums`, but the chunk table carries each chunk's last row.
    """
    base = df.select("*", F.struct(*keys).alias("_key"), F.coalesce(chunk, F.lit(NO_CHUNK)).alias("_chunk"), F.struct(*columns).alias("_row"))
    last = base.groupBy("_key", "_chunk").agg(F.max(F.struct(*order, "_row")).alias("_last"))
    carry = last.select(F.col("_key").alias("_k"), F.col("_chunk").alias("_k_chunk"),
                        F.lag("_last._row").over(Window.partitionBy("_key").orderBy("_chunk")).alias("_carry"))
    joined = base.join(carry, (F.col("_key") == F.col("_k")) & (F.col("_chunk") == F.col("_k_chunk")))
    within = F.lag("_row").over(Window.partitionBy("_key", "_chunk").orderBy(*order))
    return joined.select(*df.columns, F.coalesce(within, F.col("_carry")).alias(name))


def max_before(df: DataFrame, order: str, value: str, chunk: Column,
               name: str = "max_before", seed: Column | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over all strictly earlier rows, of any key.

    ``order`` must be unique. ``seed`` is the maximum carried in from rows
    seen before ``df`` (a previous micro-batch). Chunk maxima are aggregated
    map-side; the chunk table (one row per chunk) is the only data that a
    single task scans, and the data itself is sorted once, per chunk.
    """
    base = df.withColumn("_chunk", F.coalesce(chunk, F.lit(NO_CHUNK)))
    chunks = base.groupBy("_chunk").agg(F.max(value).alias("_c_max"))
    carry_w = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(
        F.col("_chunk").alias("_k_chunk"), F.max("_c_max").over(carry_w).alias("_carry_max")
    )
    joined = base.join(carry, base["_chunk"] == carry["_k_chunk"])
    inner_w = Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    seed = seed if seed is not None else F.lit(None)
    return joined.select(
        *df.columns, F.greatest(seed, "_carry_max", F.max(value).over(inner_w)).alias(name)
    )
