"""Loading and parsing the raw feeds once, shared by every plan.

Each loader reads only the columns it needs (pruned at the parquet scan),
keeps one copy of each redelivered message and parses the lines.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import records, scans
from eddy.session import new_scratch_path
from eddy.sources.tables import read_table

ITEM_FEED = "item_feed"
DETAIL_FEED = "detail_feed"
EVENT_FEED = "event_feed"
WORD_FEED = "word_feed"
KEYED_READINGS = "keyed_readings"
FRUIT_TALLY = "fruit_tally"
COUNTER_FEED = "counter_feed"
#: Event messages that one task parses and sorts, which takes some hundred megabytes.
TASK_ROWS = 1 << 19
#: Event offsets that stay together: few enough that tasks get about equally many.
EVENT_CHUNK = 1 << 14


def event_tasks(spark: SparkSession, data_dir: str, task_rows: int = TASK_ROWS) -> int:
    """How many tasks the event feed needs for their memory not to grow with it; at least the session's shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(read_table(spark, data_dir, EVENT_FEED).count() / task_rows))


def side_folder(spark: SparkSession, side_outputs: str | None, job: str) -> str:
    """Where a job's side outputs go: the caller's folder, or a new one under the shared checkpoint folder."""
    return side_outputs.rstrip("/") if side_outputs else new_scratch_path(spark, job)


def rejects(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Rejected messages of the ``item``, ``detail`` and ``event`` feeds, each once: ``feed, msg_offset, line, reason``.

    Lines are parsed where they are read, and only rejected ones are shuffled to drop repeats.
    """
    parsers = {"item": (ITEM_FEED, records.parse_items), "detail": (DETAIL_FEED, records.parse_details),
               "event": (EVENT_FEED, records.parse_timed_events)}

    def one(feed: str) -> DataFrame:
        table, parse = parsers[feed]
        raw = read_table(spark, data_dir, table).select("msg_offset", "line")
        return records.distinct_messages(records.quarantined(parse(raw), feed))

    return reduce(DataFrame.unionByName, [one(feed) for feed in feeds])


def item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct item messages: ``msg_offset, logged_at, line``."""
    raw = read_table(spark, data_dir, ITEM_FEED).select("msg_offset", "logged_at", "line")
    return records.distinct_messages(raw)


def detail_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct detail messages: ``msg_offset, logged_at, line``."""
    raw = read_table(spark, data_dir, DETAIL_FEED).select("msg_offset", "logged_at", "line")
    return records.distinct_messages(raw)


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event messages: ``msg_offset, arrived_at, line``."""
    return chunked_event_messages(spark, data_dir).drop("chunk")


def chunked_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event messages with their ``chunk`` of offsets: ``msg_offset, arrived_at, line, chunk``.

    All messages of a ``chunk`` of offsets are in one task, so an ordered scan over chunks needs no further shuffle.
    """
    chunk = F.coalesce(scans.offset_chunk("msg_offset", EVENT_CHUNK), F.lit(scans.NO_CHUNK)).alias("chunk")
    raw = read_table(spark, data_dir, EVENT_FEED).select("msg_offset", "arrived_at", "line", chunk)
    return records.distinct_messages(raw.repartition(event_tasks(spark, data_dir), "chunk"))


def parsed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_items(item_messages(spark, data_dir))


def parsed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_details(detail_messages(spark, data_dir))


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_timed_events(chunked_event_messages(spark, data_dir))


def valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """``msg_offset, logged_at, line, order_id, product_name, price`` of valid item lines."""
    return records.valid(parsed_items(spark, data_dir))


def valid_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """``msg_offset, logged_at, line, order_id, create_time, address`` of valid detail lines."""
    return records.valid(parsed_details(spark, data_dir))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``msg_offset, arrived_at, line, chunk, key, epoch_ms, ts`` of valid event lines."""
    return records.valid(parsed_events(spark, data_dir))


# Reference SQL (DuckDB) for the parsed feeds, over views named like the tables.
# Times come out as plain UTC timestamps.
# Split on commas with trailing empty fields dropped; a comma-only line has no field.
VALID_ITEMS_SQL = r"""
WITH m AS (SELECT DISTINCT msg_offset, logged_at AT TIME ZONE 'UTC' AS logged_at, line FROM item_feed),
f AS (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM m),
p AS (SELECT *, regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price_text FROM f
      WHERE line IS NOT NULL AND len(fields) >= 3)
SELECT msg_offset, logged_at, fields[1] AS order_id, fields[2] AS product_name,
       CAST(price_text AS DOUBLE) AS price
FROM p WHERE regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

VALID_DETAILS_SQL = r"""
WITH m AS (SELECT DISTINCT msg_offset, logged_at AT TIME ZONE 'UTC' AS logged_at, line FROM detail_feed),
f AS (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM m)
SELECT msg_offset, logged_at, fields[1] AS order_id, fields[2] AS create_time, fields[3] AS address
FROM f WHERE line IS NOT NULL AND len(fields) >= 3
"""

VALID_EVENTS_SQL = r"""
WITH m AS (SELECT DISTINCT msg_offset, arrived_at AT TIME ZONE 'UTC' AS arrived_at, line FROM event_feed),
f AS (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM m)
SELECT msg_offset, arrived_at, fields[1] AS key, TRY_CAST(fields[2] AS BIGINT) AS epoch_ms,
       make_timestamp(TRY_CAST(fields[2] AS BIGINT) * 1000) AS ts
FROM f WHERE line IS NOT NULL AND len(fields) >= 2 AND regexp_full_match(fields[2], '-?[0-9]+')
  AND TRY_CAST(fields[2] AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
"""


def with_views(sql: str, **views: str) -> str:
    """Prefix ``sql`` with CTEs defining ``views`` (name -> SQL)."""
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in views.items())
    return f"WITH {ctes}\n{sql}"
