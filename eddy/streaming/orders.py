"""Order streams: the one-slot pairing, its latest results, overdue orders and the inner join.

* :func:`pair_batches` pairs the orders of two live feeds by the rules of
  :mod:`eddy.operators.joins`. The feeds may advance unevenly: a row waits
  until both have passed its time. Each order id keeps at most one row, its
  stored item or detail, which never expires.
* :func:`overdue_batches` reports orders whose other half has not come in time.
* :func:`join_orders_stream` is Spark's stream-stream inner join: each match
  is emitted once, whichever side arrives first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.joins import DETAIL, ITEM, pair_orders, with_result_text
from eddy.streaming.state import Carried, KeyedTable

ROW_SCHEMA = ("order_id string, logged_at timestamp, side int, msg_offset long, "
              "product_name string, price double, create_time string, address string")
ROW_COLUMNS = [c.split()[0] for c in ROW_SCHEMA.split(", ")]
PAIR_SCHEMA = ("item_offset long, item_pos int, detail_offset long, detail_pos int, order_id string, product_name string, "
               "price double, create_time string, address string, item_logged_at timestamp, detail_logged_at timestamp")


def tagged_orders(items: DataFrame, details: DataFrame) -> DataFrame:
    """Valid items and details as one frame, told apart by ``side``."""
    both = items.withColumn("side", F.lit(ITEM)).unionByName(details.withColumn("side", F.lit(DETAIL)), allowMissingColumns=True)
    return both.select(ROW_COLUMNS)


def _pair(rows: DataFrame) -> DataFrame:
    return pair_orders(rows.filter(F.col("side") == ITEM), rows.filter(F.col("side") == DETAIL))


def _stored(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The row that each order id has stored once its ``rows`` have given ``pairs``.

    An item is stored unless it took a detail on arrival. From the first stored item on, the
    latest item stays; before that, a detail stays if nothing came after it.
    """
    taken = pairs.filter("detail_logged_at < item_logged_at").groupBy("order_id").agg(F.count("*").alias("taken"))
    row = F.struct(ROW_COLUMNS[1:])
    is_item = F.col("side") == ITEM
    seen = rows.groupBy("order_id").agg(F.count_if(is_item).alias("items"), F.max(F.when(is_item, row)).alias("item"),
                                        F.max(row).alias("last"))
    stored = F.when(F.col("items") > F.coalesce("taken", F.lit(0)), F.col("item")).when(F.col("last.side") == DETAIL, F.col("last"))
    return (seen.join(taken, "order_id", "left").select("order_id", stored.alias("row"))
            .filter("row is not null").select("order_id", "row.*"))


def _waiting(root: str) -> Carried:
    return Carried(root, "waiting", ROW_SCHEMA)


def _stored_rows(root: str) -> KeyedTable:
    return KeyedTable(root, "stored", "order_id", ROW_SCHEMA)


def pair_batches(root: str, emit: Callable[[DataFrame, int], DataFrame], then: Callable[[DataFrame, int], None] | None = None):
    """Handler pairing micro-batches of :func:`tagged_orders`; ``then`` gets the pairs that ``emit`` has written.

    Each feed must bring its own rows in the order of ``logged_at``. Rows that the other feed has not passed yet
    wait for a later batch. A batch reads and rewrites only the buckets of stored rows that its order ids fall into.
    """
    waiting, stored = _waiting(root), _stored_rows(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.unionByName(waiting.after(batch.sparkSession, batch_id - 1)).persist()
        # The latest row of either feed always waits, so the rows at hand tell how far both are.
        reached = rows.groupBy("side").agg(F.max("logged_at").alias("t"))
        passed = reached.agg(F.when(F.count("*") == 2, F.unix_micros(F.min("t")))).first()[0]
        ready = F.lit(False) if passed is None else F.unix_micros("logged_at") < passed
        due = rows.filter(ready)
        going = due.unionByName(stored.open(batch_id, due)).persist()
        pairs = emit(_pair(going), batch_id)
        if then:
            then(pairs, batch_id)
        stored.write(batch_id, _stored(going, pairs))
        waiting.write(batch_id, rows.filter(~ready))
        going.unpersist()
        rows.unpersist()
    return handle


def last_pairs(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame:
    """Pairs of the rows still waiting after ``batch_id``, if no more rows come.

    They are not saved, so a resumed run can still put new rows between them.
    """
    waiting = _waiting(root).after(spark, batch_id)
    stored = _stored_rows(root).after(spark, batch_id).join(waiting.select("order_id"), "order_id", "left_semi")
    return _pair(stored.unionByName(waiting))


def merge_results(root: str):
    """Keep the latest pair of every order id: a ``then`` of :func:`pair_batches`."""
    table = _results(root)

    def merge(pairs: DataFrame, batch_id: int) -> None:
        fresh = ranked_results(pairs)
        table.write(batch_id, latest_results(table.open(batch_id, fresh).unionByName(fresh)))

    return merge


def _results(root: str) -> KeyedTable:
    return KeyedTable(root, "results", "order_id", "order_id string, result string, item_offset long, detail_offset long, paired_at timestamp")


def ranked_results(pairs: DataFrame) -> DataFrame:
    """Pairs as rows of the result table."""
    return with_result_text(pairs).select("order_id", "result", "item_offset", "detail_offset",
                                          F.greatest("item_logged_at", "detail_logged_at").alias("paired_at"))


def latest_results(results: DataFrame) -> DataFrame:
    """Per order id the row paired last; of equal times the later detail, then the later item."""
    newest = F.max(F.struct("paired_at", "detail_offset", "item_offset", "result")).alias("p")
    return results.groupBy("order_id").agg(newest).select("order_id", "p.result", "p.item_offset", "p.detail_offset", "p.paired_at")


def current_results(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame:
    """The result table after ``batch_id``, with the pairs of rows that still wait."""
    return latest_results(_results(root).after(spark, batch_id).unionByName(ranked_results(last_pairs(spark, root, batch_id))))


def first_times(items: DataFrame, details: DataFrame) -> DataFrame:
    """Per order id, when each feed first had it; for rejected messages together, when each feed had the last one.

    Spark's state store keeps both times of every order id, so a micro-batch touches only its own orders. Both inputs
    are parsed feeds; repeated messages change nothing.
    """
    both = items.select("order_id", "reason", "logged_at", F.lit(ITEM).alias("side")).unionByName(
        details.select("order_id", "reason", "logged_at", F.lit(DETAIL).alias("side")))
    times = both.select(F.col("reason").isNull().alias("is_valid"), F.when(F.col("reason").isNull(), F.col("order_id")).alias("order_id"),
                        F.when(F.col("side") == ITEM, F.col("logged_at")).alias("item"), F.when(F.col("side") == DETAIL, F.col("logged_at")).alias("detail"))
    return times.groupBy("is_valid", "order_id").agg(F.min("item").alias("item"), F.min("detail").alias("detail"),
                                                     F.max("item").alias("last_item"), F.max("detail").alias("last_detail"))


OVERDUE_SCHEMA = "order_id string, side string, waiting_since timestamp"


def _clock(root: str) -> Carried:
    return Carried(root, "clock", "last_item timestamp, last_detail timestamp")


def _undecided(root: str) -> Carried:
    return Carried(root, "undecided", OVERDUE_SCHEMA)


def _limit_passed(now: int | None, wait_s: float) -> Column:
    """Whether an order's waiting time ended before ``now``, in microseconds since the epoch; false without it."""
    return F.lit(False) if now is None else F.unix_micros("waiting_since") + int(wait_s * 1_000_000) < now


def overdue_batches(root: str, emit: Callable[[DataFrame, int], DataFrame], wait_s: float = 3600):
    """Handler of :func:`first_times` in update mode, for orders whose other half is late.

    An order is decided once both feeds have passed its limit, since each brings its rows in the order of ``logged_at``.
    Only undecided orders are carried over, so their number follows the wait, not the age of the stream.
    """
    clock, undecided = _clock(root), _undecided(root)
    slower = F.when(F.count("last_item") * F.count("last_detail") > 0, F.unix_micros(F.least(F.max("last_item"), F.max("last_detail"))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.persist()
        before = clock.after(spark, batch_id - 1)
        times = before.unionByName(changed.select("last_item", "last_detail"))
        passed_before, passed = before.agg(slower).first()[0], times.agg(slower).first()[0]
        since, other = F.least("item", "detail"), F.greatest("item", "detail")
        orders = changed.filter("is_valid").select(
            "order_id", F.when(F.col("item") == since, "item").otherwise("detail").alias("side"), since.alias("waiting_since"),
            F.when(F.col("item").isNotNull() & F.col("detail").isNotNull(), F.unix_micros(other)).alias("other"))
        in_time = F.coalesce(F.col("other") <= F.unix_micros("waiting_since") + int(wait_s * 1_000_000), F.lit(False))
        missed = orders.filter(~in_time & ~_limit_passed(passed_before, wait_s)).drop("other")
        carried = undecided.after(spark, batch_id - 1).join(orders.select("order_id"), "order_id", "left_anti")
        rows = carried.unionByName(missed).persist()
        emit(rows.filter(_limit_passed(passed, wait_s)), batch_id)
        undecided.write(batch_id, rows.filter(~_limit_passed(passed, wait_s)))
        clock.write(batch_id, times.agg(F.max("last_item").alias("last_item"), F.max("last_detail").alias("last_detail")))
        rows.unpersist()
        changed.unpersist()

    return handle


def last_overdue(spark: SparkSession, root: str, batch_id: int | None, wait_s: float = 3600) -> DataFrame:
    """Undecided orders that are overdue if no more rows come: those whose limit either feed has passed."""
    newest = _clock(root).after(spark, batch_id).agg(F.unix_micros(F.max(F.greatest("last_item", "last_detail")))).first()[0]
    return _undecided(root).after(spark, batch_id).filter(_limit_passed(newest, wait_s))


def join_orders_stream(items: DataFrame, details: DataFrame, max_wait: str | None = None) -> DataFrame:
    """Stream-stream inner join of valid items and details on the exact order id.

    Unmatched rows wait forever by default. With ``max_wait`` (e.g. ``"2 hours"``)
    rows only match a partner logged within that time, and older state is dropped.
    """
    i = items.select(F.col("msg_offset").alias("item_offset"), F.col("order_id").alias("i_order"),
                     "product_name", "price", F.col("logged_at").alias("i_logged"))
    d = details.select(F.col("msg_offset").alias("detail_offset"), F.col("order_id").alias("d_order"),
                       "create_time", "address", F.col("logged_at").alias("d_logged"))
    cond = F.col("i_order") == F.col("d_order")
    if max_wait:
        i = i.withWatermark("i_logged", max_wait)
        d = d.withWatermark("d_logged", max_wait)
        span = F.expr(f"INTERVAL {max_wait}")
        cond = cond & F.col("d_logged").between(F.col("i_logged") - span, F.col("i_logged") + span)
    return i.join(d, cond, "inner").select(
        "item_offset", "detail_offset", F.col("i_order").alias("order_id"), "product_name", "price",
        "create_time", "address",
    )
