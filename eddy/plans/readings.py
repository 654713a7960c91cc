"""Keyed-reading and fruit-tally jobs: running totals and count windows.

Arrival order is ``seq``. Ordered results use the two-level scans, so the hot
keys (a handful of keys hold a large share of readings) are split by chunks
of ``seq`` rather than sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import keyed, scans, windows
from eddy.plans.feeds import FRUIT_TALLY, KEYED_READINGS
from eddy.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KEYED_READINGS).select("seq", "key", "value", "arrived_at")


def _chunk():
    return scans.offset_chunk("seq")


def keyed_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading: the key's total of non-null values so far and its reading count."""
    out = keyed.running_sum(readings(spark, data_dir), ["key"], "value", ["seq"], _chunk())
    return out.select("seq", "key", "total", "count")


def fruit_running_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every tally row: the fruit's total amount so far (fruit names compared exactly)."""
    tally = read_table(spark, data_dir, FRUIT_TALLY).select("seq", "fruit", "amount")
    out = keyed.running_sum(tally, ["fruit"], "amount", ["seq"], _chunk(), count="_count")
    return out.select("seq", "fruit", "amount", "total")


def keyed_average_of_three_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the average of every complete batch of three readings."""
    return keyed.count_batch_avg(readings(spark, data_dir), ["key"], "value", ["seq"], _chunk(), 3)


def keyed_concat_of_three_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, every complete batch of three readings joined as ``a - b - c``."""
    return keyed.count_batch_concat(readings(spark, data_dir), ["key"], "value", ["seq"], _chunk(), 3)


def keyed_sum_of_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the sum of every complete batch of three readings (fire and purge)."""
    return keyed.count_batch_sum(readings(spark, data_dir), ["key"], "value", ["seq"], _chunk(), 3)


def keyed_sliding_sum_of_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, at every second reading, the sum of the newest three readings."""
    return keyed.count_sliding_sum(readings(spark, data_dir), ["key"], "value", ["seq"], _chunk(), 3, 2)


def readings_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 10 s window of arrival: rows, non-null values, total, min, max, average."""
    out = windows.windowed(readings(spark, data_dir), ["key"], "arrived_at", 10).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("values"),
        F.sum(F.col("value").cast("bigint")).alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return out.select(
        "key", "window_start", "rows", "values", "total", "min_value", "max_value",
        F.try_divide(F.col("total").cast("double"), F.col("values")).alias("avg"),
    )


# Reference SQL (DuckDB) over the views keyed_readings and fruit_tally.
KEYED_RUNNING_SUM_SQL = """SELECT seq, key,
  CAST(coalesce(sum(value) OVER w, 0) AS BIGINT) AS total, count(*) OVER w AS count
  FROM keyed_readings WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)"""
FRUIT_RUNNING_SUM_SQL = """SELECT seq, fruit, amount, CAST(sum(amount) OVER (PARTITION BY fruit ORDER BY seq
  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total FROM fruit_tally"""
_BATCHED = """WITH b AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 + 1 AS batch
  FROM keyed_readings) """
KEYED_AVERAGE_OF_THREE_SQL = _BATCHED + """SELECT key, CAST(batch AS BIGINT) AS batch, avg(value) AS avg
  FROM b GROUP BY key, batch HAVING count(*) = 3"""
KEYED_CONCAT_OF_THREE_SQL = _BATCHED + """SELECT key, CAST(batch AS BIGINT) AS batch,
  coalesce(string_agg(CAST(value AS VARCHAR), ' - ' ORDER BY seq), '') AS joined
  FROM b GROUP BY key, batch HAVING count(*) = 3"""
KEYED_SLIDING_SUM_OF_THREE_SQL = """SELECT key, rn, total FROM (
  SELECT key, row_number() OVER w AS rn,
    CAST(sum(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS total
  FROM keyed_readings WINDOW w AS (PARTITION BY key ORDER BY seq)) WHERE rn % 2 = 0"""
READINGS_WINDOW_STATS_SQL = """SELECT key, time_bucket(INTERVAL 10 SECOND, arrived_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') AS window_start,
  count(*) AS rows, count(value) AS values, CAST(sum(value) AS BIGINT) AS total, min(value) AS min_value,
  max(value) AS max_value, sum(value) / count(value) AS avg FROM keyed_readings GROUP BY 1, 2"""
KEYED_SUM_OF_THREE_SQL = _BATCHED + """SELECT key, CAST(batch AS BIGINT) AS batch, CAST(sum(value) AS BIGINT) AS total
  FROM b GROUP BY key, batch HAVING count(*) = 3"""
