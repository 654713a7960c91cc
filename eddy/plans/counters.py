"""Counter-feed jobs: even filter, union, two-input map, text and sequence checks.

Every counter source emits the whole sequence 10, 11, 12, ... once; several
sources interleave in one feed, ``seq`` being the arrival position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import flow
from eddy.plans.feeds import COUNTER_FEED
from eddy.sources.tables import read_table


def counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTER_FEED).select("seq", "source_id", "value")


def _even_sources(df: DataFrame) -> DataFrame:
    return df.filter(F.col("source_id") % 2 == 0)


def _odd_sources(df: DataFrame) -> DataFrame:
    return df.filter(F.col("source_id") % 2 != 0)


def counter_even_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The even values of every source (equal values of different sources stay apart)."""
    return flow.filter_even(counters(spark, data_dir), "value")


def counter_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counters of even and odd sources merged into one stream, duplicates kept."""
    c = counters(spark, data_dir)
    even = _even_sources(c).select("seq", F.lit("even").alias("branch"), "source_id", "value")
    odd = _odd_sources(c).select("seq", F.lit("odd").alias("branch"), "source_id", "value")
    return flow.union_all(even, odd)


def counter_co_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers (even sources) get one added; text (odd sources) gets the character 1 appended."""
    c = counters(spark, data_dir)
    return flow.co_map(
        _even_sources(c), _odd_sources(c),
        F.col("value") + 1, F.concat(F.col("value").cast("string"), F.lit("1")),
        keep=["seq"], side_a="number", side_b="text",
    )


def map_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counter value as decimal text, one row per row."""
    return flow.map_to_text(counters(spark, data_dir), "value", "text").select("seq", "text")


def counter_sequence_check(spark: SparkSession, data_dir: str, start: int = 10) -> DataFrame:
    """Per source: rows, bounds, distinct values, values missing from ``start`` up, repeats."""
    out = counters(spark, data_dir).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.countDistinct("value").alias("distinct_values"),
    )
    missing = F.col("max_value") - start + 1 - F.col("distinct_values")
    repeats = F.col("rows") - F.col("distinct_values")
    return out.select(
        "source_id", "rows", "min_value", "max_value", "distinct_values",
        missing.alias("missing"), repeats.alias("repeats"),
        ((F.col("min_value") == start) & (missing == 0) & (repeats == 0)).alias("ok"),
    )


# Reference SQL (DuckDB) over the view counter_feed.
COUNTER_EVEN_FILTER_SQL = "SELECT seq, source_id, value FROM counter_feed WHERE value % 2 = 0"
COUNTER_UNION_SQL = """SELECT seq, CASE WHEN source_id % 2 = 0 THEN 'even' ELSE 'odd' END AS branch, source_id, value
  FROM counter_feed"""
COUNTER_CO_MAP_SQL = """SELECT seq, CASE WHEN source_id % 2 = 0 THEN 'number' ELSE 'text' END AS side,
  CASE WHEN source_id % 2 = 0 THEN CAST(value + 1 AS VARCHAR) ELSE CAST(value AS VARCHAR) || '1' END AS value
  FROM counter_feed"""
MAP_TO_TEXT_SQL = "SELECT seq, CAST(value AS VARCHAR) AS text FROM counter_feed"
COUNTER_SEQUENCE_CHECK_SQL = """SELECT source_id, count(*) AS rows, min(value) AS min_value, max(value) AS max_value,
  count(DISTINCT value) AS distinct_values, max(value) - 10 + 1 - count(DISTINCT value) AS missing,
  count(*) - count(DISTINCT value) AS repeats,
  min(value) = 10 AND max(value) - 10 + 1 - count(DISTINCT value) = 0 AND count(*) = count(DISTINCT value) AS ok
  FROM counter_feed GROUP BY source_id"""
