"""Joining the order item and order detail streams.

Two behaviours exist for the same keyed connection of two streams:

* :func:`enrich_orders` is the relational result: every item meets every
  detail with the same order id, whatever the arrival order.
* :func:`pair_orders` keeps one slot per side and per order id, as the live
  pairing job does. An item that finds a stored detail pairs with it and
  clears the detail slot without storing itself; otherwise it replaces the
  item slot. A detail that finds a stored item pairs with it and keeps the
  item; otherwise it replaces the detail slot.

Once an item is stored it is never cleared, and from then on no detail is
stored. So, per order id in arrival order, the pairing is: until the first
item whose predecessor is not a detail (the *hold*), each item pairs with the
detail just before it; from the hold on, each detail pairs with the latest
item. :func:`pair_orders` evaluates this with windows in two levels (time
chunks of an order id, then the small chunk table), so one busy order id does
not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.render import order_result_text
from eddy.operators.scans import NO_CHUNK

ITEM, DETAIL = 0, 1
# Width of the time chunks of one order id in the pairing scan.
DEFAULT_PAIR_CHUNK_MICROS = 60_000_000


def enrich_orders(items: DataFrame, details: DataFrame) -> DataFrame:
    """Inner equi-join of valid items and details on the exact ``order_id`` string.

    Inputs carry ``msg_offset, order_id`` and their payload columns. Adaptive
    execution splits a skewed order id across tasks (skew-join handling).
    """
    i = items.select(
        F.col("msg_offset").alias("item_offset"), "order_id", "product_name", "price"
    )
    d = details.select(
        F.col("msg_offset").alias("detail_offset"), "order_id", "create_time", "address"
    )
    return i.join(d, "order_id", "inner").select(
        "item_offset", "detail_offset", "order_id", "product_name", "price", "create_time", "address"
    )


def _tagged(df: DataFrame, side: int, payload: list[str], pos: str | None) -> DataFrame:
    pos_col = F.col(pos).cast("int") if pos else F.lit(0)
    record = F.struct(
        F.col("msg_offset").alias("offset"), pos_col.alias("pos"),
        F.col("logged_at").alias("logged_at"), *[F.col(c) for c in payload],
    )
    return df.select(
        F.struct("order_id").alias("_key"), F.col("logged_at").alias("_t"),
        F.lit(side).alias("_side"), F.col("msg_offset").alias("_off"), pos_col.alias("_pos"),
        record.alias("_item" if side == ITEM else "_detail"),
    )


def scan_slots(items: DataFrame, details: DataFrame, pos: str | None = None,
               chunk_micros: int = DEFAULT_PAIR_CHUNK_MICROS) -> DataFrame:
    """Every message of both sides with what the pairing needs to know about its order id.

    ``held`` tells whether an item is stored by then, this one included; ``prev_side`` and ``next_side`` are the sides
    of the neighbouring messages, and ``has_other`` whether the other side has any message.
    """
    u = _tagged(items, ITEM, ["product_name", "price"], pos).unionByName(
        _tagged(details, DETAIL, ["create_time", "address"], pos), allowMissingColumns=True
    )
    u = u.withColumn(
        "_chunk", F.coalesce(F.floor(F.unix_micros("_t") / F.lit(chunk_micros)).cast("bigint"), F.lit(NO_CHUNK))
    )
    order = ["_t", "_side", "_off", "_pos"]
    # The latest item so far: a struct led by the order columns, so max() is the latest.
    # It is a column of the input so that the scan and the chunk summary below read
    # the same shuffled data (one exchange, reused).
    u = u.withColumn(
        "_item_ord", F.when(F.col("_side") == ITEM, F.struct(*order, F.col("_item").alias("rec")))
    ).drop("_item")
    item_ord = F.col("_item_ord")
    w = Window.partitionBy("_key", "_chunk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    scanned = u.select(
        "*",
        F.lag("_side").over(w).alias("_prev_side_in"),
        F.lead("_side").over(w).alias("_next_side_in"),
        F.lag("_detail").over(w).alias("_prev_detail_in"),
        F.max(item_ord).over(upto).alias("_run_item_in"),
    ).withColumn(
        "_hold_in",
        F.coalesce((F.col("_side") == ITEM) & (F.col("_prev_side_in") == ITEM), F.lit(False)).cast("int"),
    ).withColumn("_run_hold_in", F.max("_hold_in").over(upto))

    # Per (order id, chunk): what the other chunks need to know.
    chunks = scanned.groupBy("_key", "_chunk").agg(
        F.max(F.when(F.col("_prev_side_in").isNull(), F.col("_side"))).alias("_first_side"),
        F.max(F.struct(*order, F.col("_detail").alias("detail"))).alias("_last_row"),
        F.max(item_ord).alias("_last_item"),
        F.max("_hold_in").alias("_hold_after_first"),
        F.min("_side").alias("_least"), F.max("_side").alias("_most"),
    )
    of_key = Window.partitionBy("_key")
    cw = of_key.orderBy("_chunk")
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(
        "_key", "_chunk", "_first_side", "_hold_after_first", "_last_item",
        F.lag(F.col("_last_row._side")).over(cw).alias("_prev_last_side"),
        F.lag(F.col("_last_row.detail")).over(cw).alias("_prev_last_detail"),
        F.lead("_first_side").over(cw).alias("_next_first_side"),
        (F.min("_least").over(of_key) < F.max("_most").over(of_key)).alias("has_other"),
    ).withColumn(
        "_first_hold",
        (F.col("_first_side") == ITEM)
        & (F.col("_prev_last_side").isNull() | (F.col("_prev_last_side") == ITEM)),
    ).withColumn(
        "_chunk_hold", F.greatest(F.col("_first_hold").cast("int"), F.col("_hold_after_first"))
    ).select(
        F.col("_key").alias("_k"), F.col("_chunk").alias("_kc"),
        "_prev_last_side", "_prev_last_detail", "_next_first_side", "_first_hold", "has_other",
        F.coalesce(F.max("_chunk_hold").over(before), F.lit(0)).alias("_held_before"),
        F.max("_last_item").over(before).alias("_item_before"),
    )
    first, last = F.col("_prev_side_in").isNull(), F.col("_next_side_in").isNull()
    return scanned.join(carry, (F.col("_key") == F.col("_k")) & (F.col("_chunk") == F.col("_kc"))).select(
        F.col("_key.order_id").alias("order_id"), F.col("_side").alias("side"), "has_other",
        F.col("_item_ord.rec").alias("_item"), "_detail",
        F.when(first, F.col("_prev_last_side")).otherwise(F.col("_prev_side_in")).alias("prev_side"),
        F.when(last, F.col("_next_first_side")).otherwise(F.col("_next_side_in")).alias("next_side"),
        F.when(first, F.col("_prev_last_detail")).otherwise(F.col("_prev_detail_in")).alias("_prev_detail"),
        ((F.col("_held_before") == 1) | F.col("_first_hold") | (F.col("_run_hold_in") == 1)).alias("held"),
        F.greatest(F.col("_item_before"), F.col("_run_item_in")).getField("rec").alias("_latest_item"),
    )


def pair_orders(items: DataFrame, details: DataFrame, pos: str | None = None,
                chunk_micros: int = DEFAULT_PAIR_CHUNK_MICROS) -> DataFrame:
    """One-slot-per-side pairing of items and details per exact ``order_id``.

    Inputs carry ``msg_offset, logged_at, order_id`` (plus ``pos`` when a
    message holds several lines) and their payloads: ``product_name, price``
    for items, ``create_time, address`` for details. Arrival order is
    ``logged_at``, then items before details, then ``msg_offset``, then ``pos``.

    Returns one row per pair: ``item_offset, item_pos, detail_offset,
    detail_pos, order_id, product_name, price, create_time, address,
    item_logged_at, detail_logged_at``.
    """
    item_pairs = (F.col("side") == ITEM) & ~F.col("held") & (F.col("prev_side") == DETAIL)
    detail_pairs = (F.col("side") == DETAIL) & F.col("held")
    pairs = scan_slots(items, details, pos, chunk_micros).filter(item_pairs | detail_pairs).select(
        "order_id",
        F.when(F.col("side") == ITEM, F.col("_item")).otherwise(F.col("_latest_item")).alias("i"),
        F.when(F.col("side") == ITEM, F.col("_prev_detail")).otherwise(F.col("_detail")).alias("d"),
    )
    return pairs.select(
        F.col("i.offset").alias("item_offset"), F.col("i.pos").alias("item_pos"),
        F.col("d.offset").alias("detail_offset"), F.col("d.pos").alias("detail_pos"),
        "order_id", F.col("i.product_name").alias("product_name"), F.col("i.price").alias("price"),
        F.col("d.create_time").alias("create_time"), F.col("d.address").alias("address"),
        F.col("i.logged_at").alias("item_logged_at"), F.col("d.logged_at").alias("detail_logged_at"),
    )


def unpaired_messages(items: DataFrame, details: DataFrame, pos: str | None = None,
                      chunk_micros: int = DEFAULT_PAIR_CHUNK_MICROS) -> DataFrame:
    """The messages that are in no pair of :func:`pair_orders`, and what became of them.

    Once an item is stored, an item goes unpaired unless a detail follows it. Before that, a detail goes
    unpaired unless an item follows it. Such a message was ``overwritten`` by the one that follows it, or
    is still ``waiting`` if none does.
    """
    is_item = F.col("side") == ITEM
    unused = (is_item == F.col("held")) & ~F.col("next_side").eqNullSafe(F.when(is_item, DETAIL).otherwise(ITEM))
    record = F.when(is_item, F.struct("_item.offset", "_item.logged_at")).otherwise(F.struct("_detail.offset", "_detail.logged_at"))
    return scan_slots(items, details, pos, chunk_micros).filter(unused).select(
        F.when(is_item, "item").otherwise("detail").alias("side"), record["offset"].alias("msg_offset"), "order_id",
        record["logged_at"].alias("logged_at"), F.col("has_other").alias("has_other_side"),
        F.when(F.col("next_side").isNull(), "waiting").otherwise("overwritten").alias("fate"),
    )


def with_result_text(pairs: DataFrame) -> DataFrame:
    """Add ``result``: the pair rendered as ``(id,name,price,create_time,address)``."""
    return pairs.withColumn(
        "result",
        order_result_text(F.col("order_id"), F.col("product_name"), F.col("price"),
                          F.col("create_time"), F.col("address")),
    )


def latest_pair_per_order(pairs: DataFrame) -> DataFrame:
    """Per order id, the pair with the latest time: later ``logged_at`` of its two
    messages, then the later detail offset, then the later item offset."""
    pair_time = F.greatest("item_logged_at", "detail_logged_at")
    ranked = F.struct(pair_time.alias("t"), F.col("detail_offset"), F.col("item_offset"))
    return pairs.groupBy("order_id").agg(
        F.max_by(F.struct("result", "item_offset", "detail_offset"), ranked).alias("p")
    ).select("order_id", "p.result", "p.item_offset", "p.detail_offset")


