"""Order jobs: parse the item and detail feeds, pair or join them, report.

The flagship :func:`order_enrichment_job` reads both feeds, sets bad lines
aside, pairs items with details per order id with one slot per side, and
renders each pair as ``(id,name,price,create_time,address)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.timefmt import hour_start, millis_between, parse_utc_datetime
from eddy.operators import joins, records
from eddy.operators.scans import offset_chunk, running_sums, with_previous
from eddy.plans import feeds
from eddy.session import new_scratch_path
from eddy.sinks.jdbc import append_jdbc
from eddy.sinks.tables import merge_latest, read_latest, write_table
from eddy.sources.tables import read_table


def quarantine(spark: SparkSession, data_dir: str, side_outputs: str | None, *sources: str) -> None:
    """Write the rejected messages of some feeds to the side output ``quarantine``."""
    write_table(feeds.rejects(spark, data_dir, *sources), f"{feeds.side_folder(spark, side_outputs, 'orders')}/quarantine")


def parse_order_items(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """Valid item lines as ``msg_offset, order_id, product_name, price``.

    Rejected lines (offset, raw text, reason) go to the table ``quarantine`` under ``side_outputs``, or a new folder.
    """
    quarantine(spark, data_dir, side_outputs, "item")
    return feeds.valid_items(spark, data_dir).select("msg_offset", "order_id", "product_name", "price")


def parse_order_details(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """Valid detail lines as ``msg_offset, order_id, create_time, address`` (all text).

    Rejected lines go to the table ``quarantine`` under ``side_outputs``, or a new folder.
    """
    quarantine(spark, data_dir, side_outputs, "detail")
    return feeds.valid_details(spark, data_dir).select("msg_offset", "order_id", "create_time", "address")


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid item joined with every valid detail of the same order id."""
    return joins.enrich_orders(feeds.valid_items(spark, data_dir), feeds.valid_details(spark, data_dir))


def order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-slot pairs of the order job, with both messages' ``logged_at``."""
    return joins.pair_orders(feeds.valid_items(spark, data_dir), feeds.valid_details(spark, data_dir))


def order_enrichment_job(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """Pairs with their rendered ``result`` text, keyed by the two message offsets.

    Rejected item and detail lines (feed, offset, raw text, reason) are written to the
    table ``quarantine`` under ``side_outputs``, or a new folder.
    """
    quarantine(spark, data_dir, side_outputs, "item", "detail")
    return joins.with_result_text(order_pairs(spark, data_dir)).select(
        "item_offset", "detail_offset", "order_id", "product_name", "price",
        "create_time", "address", "result",
    )


def order_results_to_db_job(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                            table: str = "order_result",
                            properties: dict[str, str] | None = None,
                            side_outputs: str | None = None) -> DataFrame:
    """Append each rendered pair as one row of ``order_result(result)``.

    The connection comes from the caller. Without ``jdbc_url`` nothing is
    written and the rows that would be appended are returned. The table has
    no key: a retried write may insert rows twice.
    """
    results = order_enrichment_job(spark, data_dir, side_outputs).select("result")
    if jdbc_url:
        append_jdbc(results, jdbc_url, table, properties or {})
    return results


def order_topics_job(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """Order pairing over topic messages that may each hold several lines.

    Each feed stands for a topic read from the earliest offset; messages are
    split on line feeds and each line keeps its position in the message.
    """
    def lines(feed: str) -> DataFrame:
        raw = read_table(spark, data_dir, feed).select("msg_offset", "logged_at", "line")
        return records.message_lines(records.distinct_messages(raw))

    parsed_items = records.parse_items(lines(feeds.ITEM_FEED))
    parsed_details = records.parse_details(lines(feeds.DETAIL_FEED))
    rejects = records.quarantined(parsed_items, "item").unionByName(records.quarantined(parsed_details, "detail"))
    write_table(rejects, f"{feeds.side_folder(spark, side_outputs, 'order-topics')}/quarantine")
    items, details = records.valid(parsed_items), records.valid(parsed_details)
    pairs = joins.with_result_text(joins.pair_orders(items, details, pos="pos"))
    return pairs.select("item_offset", "item_pos", "detail_offset", "detail_pos", "order_id", "result")


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids present on exactly one side, with that side's row count and first log time."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("order_id").agg(
            F.count(F.lit(1)).alias(f"n_{name}"), F.min("logged_at").alias(f"first_{name}")
        )

    items = side(feeds.valid_items(spark, data_dir), "item")
    details = side(feeds.valid_details(spark, data_dir), "detail")
    both = items.join(details, "order_id", "full_outer")
    one_side = both.filter(F.col("n_item").isNull() | F.col("n_detail").isNull())
    is_item = F.col("n_item").isNotNull()
    return one_side.select(
        "order_id",
        F.when(is_item, F.lit("item")).otherwise(F.lit("detail")).alias("side"),
        F.when(is_item, F.col("n_item")).otherwise(F.col("n_detail")).alias("n"),
        F.when(is_item, F.col("first_item")).otherwise(F.col("first_detail")).alias("first_logged"),
    )


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids with more than one valid item or more than one valid detail message."""
    items = feeds.valid_items(spark, data_dir).groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    details = feeds.valid_details(spark, data_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("details")
    )
    both = items.join(details, "order_id", "full_outer").select(
        "order_id", F.coalesce("items", F.lit(0)).alias("items"),
        F.coalesce("details", F.lit(0)).alias("details"),
    )
    return both.filter((F.col("items") > 1) | (F.col("details") > 1))


def order_revenue_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery address: distinct orders, pairs and summed price of the pairs."""
    return order_pairs(spark, data_dir).groupBy("address").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum("price").alias("revenue"),
    )


def order_revenue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and revenue per UTC hour of the order creation time (null when unreadable)."""
    created = parse_utc_datetime(F.col("create_time"))
    return order_pairs(spark, data_dir).groupBy(hour_start(created).alias("hour")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("price").alias("revenue")
    )


def order_pair_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of the later message of a pair: how long items and details waited."""
    pairs = order_pairs(spark, data_dir)
    later = F.greatest("item_logged_at", "detail_logged_at")
    wait = F.abs(millis_between(F.col("item_logged_at"), F.col("detail_logged_at")))
    return pairs.select(
        hour_start(later).alias("hour"), wait.alias("wait_ms"),
        (F.col("detail_logged_at") < F.col("item_logged_at")).alias("detail_first"),
    ).groupBy("hour").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("detail_first"), 1)).alias("detail_first"),
        F.max("wait_ms").alias("max_wait_ms"),
        F.count(F.when(F.col("wait_ms") > 3_600_000, 1)).alias("over_1h"),
    )


def order_detail_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every version of an order's creation time and address, with the span in which it held.

    A version starts with the first detail and whenever one differs from that before it. The versions are written
    to ``table``, or a new one; a rerun writes the same. An order's details are scanned in hours of ``logged_at``.
    """
    hour = F.floor(F.unix_micros("logged_at") / 3_600_000_000).cast("bigint")
    order, held = ["logged_at", "msg_offset"], F.struct("create_time", "address")
    details = with_previous(feeds.valid_details(spark, data_dir), ["order_id"], order, hour, ["create_time", "address"], "before")
    numbered = running_sums(details, ["order_id"], order, hour, {"version": (~F.col("before").eqNullSafe(held)).cast("bigint")})
    versions = numbered.groupBy("order_id", "version").agg(
        F.first("create_time").alias("create_time"), F.first("address").alias("address"), F.min("logged_at").alias("valid_from"),
        F.count("*").alias("messages"))
    following = versions.select("order_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return write_table(versions.join(following, ["order_id", "version"], "left").select(
        "order_id", "version", "create_time", "address", "valid_from", "valid_to", "messages"),
        table or new_scratch_path(spark, "order-detail-history"))


def unpaired_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages that the pairing never used, and whether they were overwritten or still wait.

    With the pairs they account for every valid message once.
    """
    return joins.unpaired_messages(feeds.valid_items(spark, data_dir), feeds.valid_details(spark, data_dir))


def order_pair_latency_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact spread of the wait between a pair's two messages, per delivery address.

    Equal waits are counted first. Percentiles then come from running counts over the distinct waits, which are
    scanned in ranges of time, so a busy address is spread over tasks.
    """
    wait = F.abs(millis_between(F.col("item_logged_at"), F.col("detail_logged_at")))
    counts = order_pairs(spark, data_dir).groupBy("address", wait.alias("wait_ms")).agg(F.count("*").alias("n"))
    running = running_sums(counts, ["address"], ["wait_ms"], offset_chunk("wait_ms"), {"pairs": F.col("n")}, with_totals=True)
    return running.groupBy("address").agg(
        F.max("pairs_total").alias("pairs"), F.min("wait_ms").alias("min_wait_ms"),
        *[F.min(F.when(F.col("pairs") * 100 >= F.col("pairs_total") * p, F.col("wait_ms"))).alias(f"p{p}_wait_ms") for p in (50, 95, 99)],
        F.max("wait_ms").alias("max_wait_ms"),
    )


def order_result_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the pairs into a result table keyed by order id and return its contents.

    Each order id keeps the result of its latest pair (later ``logged_at`` of
    its two messages, then later detail offset, then later item offset).
    Merging the same input again leaves the table unchanged. Without
    ``table`` a new one is made under the shared checkpoint folder.
    """
    table = table or new_scratch_path(spark, "order-results")
    pairs = joins.with_result_text(order_pairs(spark, data_dir))
    rank = F.struct(F.greatest("item_logged_at", "detail_logged_at").alias("t"),
                    F.col("detail_offset"), F.col("item_offset"))
    merge_latest(pairs.select("order_id", "result", "item_offset", "detail_offset", rank.alias("_order")),
                 table, ["order_id"], F.col("_order"))
    return read_latest(spark, table).select("order_id", "result", "item_offset", "detail_offset")


def approx_price_quantiles_by_address(spark: SparkSession, data_dir: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Estimated price quartiles of the pairs per delivery address (rank error 1/accuracy)."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return order_pairs(spark, data_dir).groupBy("address").agg(
        F.count(F.lit(1)).alias("pairs"), q.alias("q")
    ).select("address", "pairs", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
             F.col("q")[2].alias("q75"))


# Reference SQL (DuckDB). The pairing is stated per order id with the hold
# rule: before the first item whose predecessor is not a detail, an item pairs
# with the detail just before it; from then on a detail pairs with the latest item.
ORDER_PAIRS_SQL = r"""
u AS (
  SELECT order_id, logged_at AS t, 0 AS side, msg_offset AS off FROM vi
  UNION ALL SELECT order_id, logged_at, 1, msg_offset FROM vd),
s AS (
  SELECT *, lag(side) OVER w AS prev_side, lag(off) OVER w AS prev_off
  FROM u WINDOW w AS (PARTITION BY order_id ORDER BY t, side, off)),
h AS (
  SELECT *,
    max(CASE WHEN side = 0 AND (prev_side IS NULL OR prev_side = 0) THEN 1 ELSE 0 END)
      OVER (PARTITION BY order_id ORDER BY t, side, off ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held,
    last_value(CASE WHEN side = 0 THEN off END IGNORE NULLS)
      OVER (PARTITION BY order_id ORDER BY t, side, off ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_item
  FROM s),
pr AS (
  SELECT order_id, off AS item_offset, prev_off AS detail_offset FROM h WHERE side = 0 AND held = 0 AND prev_side = 1
  UNION ALL SELECT order_id, last_item, off FROM h WHERE side = 1 AND held = 1),
pairs AS (
  SELECT pr.item_offset, pr.detail_offset, pr.order_id, vi.product_name, vi.price, vd.create_time, vd.address,
         vi.logged_at AS item_logged_at, vd.logged_at AS detail_logged_at,
         '(' || pr.order_id || ',' || vi.product_name || ',' || CAST(vi.price AS VARCHAR) || ','
             || vd.create_time || ',' || vd.address || ')' AS result
  FROM pr JOIN vi ON vi.msg_offset = pr.item_offset JOIN vd ON vd.msg_offset = pr.detail_offset)
"""


def order_sql(select: str) -> str:
    """``select`` over the views ``vi`` (valid items), ``vd`` (valid details) and ``pairs``."""
    return (f"WITH vi AS ({feeds.VALID_ITEMS_SQL}),\nvd AS ({feeds.VALID_DETAILS_SQL}),\n"
            f"{ORDER_PAIRS_SQL.strip()}\n{select}")


ORDER_ENRICHMENT_SQL = order_sql("SELECT item_offset, detail_offset, order_id, product_name, price, create_time, address, result FROM pairs")
ENRICH_ORDERS_SQL = order_sql("""SELECT vi.msg_offset AS item_offset, vd.msg_offset AS detail_offset, vi.order_id,
  vi.product_name, vi.price, vd.create_time, vd.address FROM vi JOIN vd ON vi.order_id = vd.order_id""")
PARSE_ORDER_ITEMS_SQL = order_sql("SELECT msg_offset, order_id, product_name, price FROM vi")
PARSE_ORDER_DETAILS_SQL = order_sql("SELECT msg_offset, order_id, create_time, address FROM vd")
ORDER_REVENUE_BY_ADDRESS_SQL = order_sql("""SELECT address, count(DISTINCT order_id) AS orders, count(*) AS pairs,
  sum(price) AS revenue FROM pairs GROUP BY address""")
ORDER_REVENUE_HOURLY_SQL = order_sql("""SELECT CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN date_trunc('hour', TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S')) END AS hour,
  count(*) AS pairs, sum(price) AS revenue FROM pairs GROUP BY 1""")
ORDER_PAIR_WAIT_SQL = order_sql("""SELECT date_trunc('hour', greatest(item_logged_at, detail_logged_at)) AS hour,
  count(*) AS pairs, count(*) FILTER (WHERE detail_logged_at < item_logged_at) AS detail_first,
  max(abs(CAST(trunc(epoch_us(item_logged_at - detail_logged_at) / 1000) AS BIGINT))) AS max_wait_ms,
  count(*) FILTER (WHERE abs(epoch_us(item_logged_at - detail_logged_at)) / 1000 > 3600000) AS over_1h
  FROM pairs GROUP BY 1""")
ORDER_RESULT_UPSERT_SQL = order_sql("""SELECT order_id, arg_max(result, (greatest(item_logged_at, detail_logged_at), detail_offset, item_offset)) AS result,
  arg_max(item_offset, (greatest(item_logged_at, detail_logged_at), detail_offset, item_offset)) AS item_offset,
  arg_max(detail_offset, (greatest(item_logged_at, detail_logged_at), detail_offset, item_offset)) AS detail_offset
  FROM pairs GROUP BY order_id""")
ORDER_RESULTS_TO_DB_SQL = order_sql("SELECT result FROM pairs")
UNMATCHED_ORDERS_SQL = order_sql("""SELECT coalesce(i.order_id, d.order_id) AS order_id,
  CASE WHEN i.order_id IS NOT NULL THEN 'item' ELSE 'detail' END AS side,
  coalesce(i.n, d.n) AS n, coalesce(i.first_logged, d.first_logged) AS first_logged
  FROM (SELECT order_id, count(*) AS n, min(logged_at) AS first_logged FROM vi GROUP BY 1) i
  FULL OUTER JOIN (SELECT order_id, count(*) AS n, min(logged_at) AS first_logged FROM vd GROUP BY 1) d
  ON i.order_id = d.order_id WHERE i.order_id IS NULL OR d.order_id IS NULL""")
DUPLICATE_ORDER_KEYS_SQL = order_sql("""SELECT coalesce(i.order_id, d.order_id) AS order_id, coalesce(i.n, 0) AS items,
  coalesce(d.n, 0) AS details
  FROM (SELECT order_id, count(*) AS n FROM vi GROUP BY 1) i
  FULL OUTER JOIN (SELECT order_id, count(*) AS n FROM vd GROUP BY 1) d ON i.order_id = d.order_id
  WHERE coalesce(i.n, 0) > 1 OR coalesce(d.n, 0) > 1""")
STREAM_ORDER_PAIRING_SQL = order_sql("SELECT item_offset, detail_offset, order_id, result FROM pairs")
ORDER_TOPICS_SQL = order_sql("""SELECT item_offset, 0 AS item_pos, detail_offset, 0 AS detail_pos, order_id, result
  FROM pairs""")
UNPAIRED_ORDER_MESSAGES_SQL = order_sql(" UNION ALL ".join(
    f"""SELECT '{side}' AS side, msg_offset, order_id, logged_at, order_id IN (SELECT order_id FROM {other}) AS has_other_side,
  CASE WHEN lead(msg_offset) OVER (PARTITION BY order_id ORDER BY logged_at, msg_offset) IS NULL THEN 'waiting' ELSE 'overwritten' END AS fate
  FROM {own} QUALIFY msg_offset NOT IN (SELECT {side}_offset FROM pairs)""" for side, own, other in (("item", "vi", "vd"), ("detail", "vd", "vi"))))
ORDER_PAIR_LATENCY_BY_ADDRESS_SQL = order_sql("""SELECT address, n AS pairs, w[1] AS min_wait_ms, w[(n * 50 + 99) // 100] AS p50_wait_ms,
  w[(n * 95 + 99) // 100] AS p95_wait_ms, w[(n * 99 + 99) // 100] AS p99_wait_ms, w[n] AS max_wait_ms
  FROM (SELECT address, count(*) AS n, list_sort(list(abs(epoch_us(item_logged_at - detail_logged_at)) // 1000)) AS w FROM pairs GROUP BY address)""")
STREAM_OVERDUE_ORDERS_SQL = order_sql("""SELECT order_id, CASE WHEN i = least(i, d) THEN 'item' ELSE 'detail' END AS side, least(i, d) AS waiting_since
  FROM (SELECT order_id, min(i) AS i, min(d) AS d FROM (
    SELECT order_id, logged_at AS i, NULL AS d FROM vi UNION ALL SELECT order_id, NULL, logged_at FROM vd) GROUP BY order_id)
  WHERE (i IS NULL OR d IS NULL OR greatest(i, d) > least(i, d) + INTERVAL 1 HOUR)
    AND (SELECT max(logged_at AT TIME ZONE 'UTC') FROM (SELECT logged_at FROM item_feed UNION ALL SELECT logged_at FROM detail_feed))
      > least(i, d) + INTERVAL 1 HOUR""")
ORDER_DETAIL_HISTORY_SQL = order_sql("""SELECT order_id, version, any_value(create_time) AS create_time, any_value(address) AS address,
  min(logged_at) AS valid_from, lead(min(logged_at)) OVER (PARTITION BY order_id ORDER BY version) AS valid_to, count(*) AS messages
  FROM (SELECT *, CAST(sum(CASE WHEN before IS NOT DISTINCT FROM (create_time, address) THEN 0 ELSE 1 END)
      OVER (PARTITION BY order_id ORDER BY logged_at, msg_offset ROWS UNBOUNDED PRECEDING) AS BIGINT) AS version
    FROM (SELECT *, lag((create_time, address)) OVER (PARTITION BY order_id ORDER BY logged_at, msg_offset) AS before FROM vd))
  GROUP BY order_id, version""")
