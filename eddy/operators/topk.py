"""Top-k per group in two levels.

Ranking all rows of a group with one window puts a big group in one task.
Rows are first ranked inside (group, hash bucket) and only the best ``k`` of
each bucket survive; the final ranking sees at most ``k * buckets`` rows per
group. Ties follow the given order columns, which must make the order total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, spread_by: list[str],
          buckets: int = 64, rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered in ``rank``."""
    bucket = F.pmod(F.hash(*[F.col(c) for c in spread_by]), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    first = staged.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    ).filter(F.col("_r") <= k).drop("_r", "_bucket")
    final_w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return first.withColumn(rank, F.row_number().over(final_w).cast("int")).filter(F.col(rank) <= k)
