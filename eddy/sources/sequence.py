"""Counter sources: each replica emits the whole sequence start, start+1, ..."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counter_sequence(spark: SparkSession, n: int, start: int = 10, replicas: int = 1) -> DataFrame:
    """``replica, value``: every replica emits ``n`` values from ``start``, spread over tasks."""
    ids = spark.range(0, n * replicas)
    return ids.select(
        (F.col("id") % replicas).cast("int").alias("replica"),
        (F.lit(start) + F.floor(F.col("id") / replicas)).cast("bigint").alias("value"),
    )


def counter_stream(spark: SparkSession, rows_per_second: int = 1, start: int = 10,
                   replicas: int = 1) -> DataFrame:
    """A live counter from the rate source: ``replica, value`` for each replica."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(
        F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))).alias("replica"),
        (F.col("value") + F.lit(start)).alias("value"),
    )
