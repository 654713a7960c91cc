"""Running totals and count windows on live streams.

Each micro-batch goes through the batch operators of :mod:`eddy.operators.keyed`, whose two-level scans
spread a busy key over many tasks. What a key carries over, its total or its newest rows, lies
in a :class:`~eddy.streaming.state.KeyedTable`. Within a micro-batch a key's rows go by the order
column; across micro-batches arrival order wins.

Handlers pass their result to ``emit(rows, batch_id)``, which must replace what an
earlier attempt of the same batch wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import split_fields
from eddy.operators import keyed
from eddy.operators.scans import offset_chunk, row_numbers, running_sums
from eddy.streaming.state import KeyedTable

Emit = Callable[[DataFrame, int], None]


def running_sum_batches(root: str, emit: Emit, key: str, value: str, order: str, key_type: str = "long"):
    """Handler adding to each row its key's running ``total`` (0 without values) and ``count``."""
    sums = {"total": F.coalesce(F.col(value).cast("bigint"), F.lit(0).cast("bigint")), "count": F.lit(1).cast("bigint")}
    table = KeyedTable(root, "totals", key, f"`{key}` {key_type}, total long, count long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(order, key, value).persist()
        before = table.open(batch_id, rows)
        emit(running_sums(rows, [key], [order], offset_chunk(order), sums, before).select(order, key, *sums), batch_id)
        added = rows.groupBy(key).agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
        table.write(batch_id, before.unionByName(added).groupBy(key).agg(*[F.sum(name).alias(name) for name in sums]))
        rows.unpersist()

    return handle


def newest_rows_batches(root: str, emit: Emit, key: str, value: str, order: str, keep: int,
                        fire: Callable[[DataFrame], DataFrame], key_type: str = "long"):
    """Handler for windows over the newest rows of a key.

    ``fire`` gets the batch's rows and the ``keep`` newest ones of before, as ``key, rn, value, is_new``; ``rn``
    numbers a key's rows from 1 on across all batches.
    """
    row = "struct<rn: bigint, value: bigint>"
    table = KeyedTable(root, "newest", key, f"`{key}` {key_type}, rn long, newest array<{row}>")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(order, key, F.col(value).cast("bigint").alias("value")).persist()
        before = table.open(batch_id, rows)
        numbered = row_numbers(rows, [key], [order], offset_chunk(order), seeds=before, with_totals=True).persist()
        carried = before.select(key, F.inline("newest")).withColumn("is_new", F.lit(False))
        emit(fire(carried.unionByName(numbered.select(key, "rn", "value", F.lit(True).alias("is_new")))), batch_id)
        # At most 2 * keep rows of a key meet here.
        last = numbered.filter(F.col("rn") > F.col("rn_total") - keep).select(key, "rn", "value").unionByName(carried.drop("is_new"))
        newest = F.slice(F.sort_array(F.collect_list(F.struct("rn", "value")), asc=False), 1, keep)
        table.write(batch_id, last.groupBy(key).agg(F.max("rn").alias("rn"), newest.alias("newest")))
        numbered.unpersist()
        rows.unpersist()

    return handle


def count_windows(key: str, n: int, *aggs: Column) -> Callable[[DataFrame], DataFrame]:
    """Windows of ``n`` rows that fire once when full; for :func:`newest_rows_batches` with ``keep`` of ``n``.

    A window counts as new if its last row is.
    """
    def fire(rows: DataFrame) -> DataFrame:
        batched = rows.withColumn("batch", keyed.batch_number(n))
        full = keyed.complete_batches(batched, [key], n, F.max("is_new").alias("_new"), *aggs)
        return full.filter("_new").drop("_new")

    return fire


def average(rows: str = "value") -> Column:
    return F.avg(F.col(rows).cast("double")).alias("avg")


def joined_text(sep: str = " - ") -> Column:
    """The values in order of arrival, null ones left out."""
    items = F.array_sort(F.collect_list(F.struct("rn", "value")))
    return F.array_join(F.transform(items, lambda x: x["value"].cast("string")), sep).alias("joined")


def sliding_sums(key: str, size: int = 3, slide: int = 2) -> Callable[[DataFrame], DataFrame]:
    """At every ``slide``-th row of a key, the sum of its newest ``size`` rows."""
    return lambda rows: keyed.slide_sums(rows, [key], "value", size, slide)


def occurrence_windows_batches(root: str, emit: Emit, windows: Callable[..., DataFrame], line: str = "line"):
    """Handler for count windows over the words of comma-separated lines, each occurrence weighing one.

    ``windows`` is :func:`~eddy.operators.keyed.occurrence_batches` or ``occurrence_slides``. Occurrences are counted
    before they are shuffled, and only their number is carried over.
    """
    table = KeyedTable(root, "occurrences", "word", "word string, n long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(split_fields(F.col(line))).alias("word"))
        fresh = words.groupBy("word").agg(F.count("*").alias("n")).persist()
        before = table.open(batch_id, fresh)
        both = before.withColumn("before", F.col("n")).unionByName(fresh.withColumn("before", F.lit(0).cast("long")))
        counts = both.groupBy("word").agg(F.sum("n").alias("n"), F.sum("before").alias("before")).persist()
        partitions = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        emit(windows(counts, ["word"], "n", partitions, before="before"), batch_id)
        table.write(batch_id, counts.select("word", "n"))
        counts.unpersist()
        fresh.unpersist()

    return handle
