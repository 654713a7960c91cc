"""Feed-health reports: redelivery counts and the quarantine of rejected lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.plans import feeds
from eddy.session import new_scratch_path
from eddy.sinks.tables import write_table
from eddy.sources.tables import read_table

FEEDS = {"item": feeds.ITEM_FEED, "detail": feeds.DETAIL_FEED, "event": feeds.EVENT_FEED,
         "word": feeds.WORD_FEED}


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, distinct messages, offsets seen more than once, extra copies."""
    def one(label: str, table: str) -> DataFrame:
        per_offset = read_table(spark, data_dir, table).groupBy("msg_offset").agg(
            F.count(F.lit(1)).alias("copies")
        )
        return per_offset.agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("copies") > 1, 1)).alias("repeated"),
        ).select(F.lit(label).alias("feed"), "rows", "messages", "repeated",
                 (F.col("rows") - F.col("messages")).alias("extra"))

    return reduce(DataFrame.unionByName, [one(label, table) for label, table in FEEDS.items()])


def bad_line_quarantine(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the rejected messages to a quarantine table and return its contents."""
    path = table or new_scratch_path(spark, "quarantine")
    return write_table(feeds.rejects(spark, data_dir, "item", "detail", "event"), path)


# Reference SQL (DuckDB).
REDELIVERY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS feed, sum(c) AS rows, count(*) AS messages, count(*) FILTER (WHERE c > 1) AS repeated,
  sum(c) - count(*) AS extra FROM (SELECT msg_offset, count(*) AS c FROM {table} GROUP BY msg_offset)"""
    for label, table in FEEDS.items()
)
