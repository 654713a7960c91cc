"""Bounded-memory estimates: heavy hitters, distinct counts and quantiles.

* Heavy hitters use Misra-Gries summaries: each task keeps at most ``k``
  counters over its rows; summaries are summed per item across tasks. Every
  estimate is below the true count by at most ``N / (k + 1)``.
* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which are
  exact for small sets and merge map-side.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them by value so
# that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(k: int, item: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[item]
            total += len(values)
            counters = counters.add(values.value_counts(dropna=False), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({
            item: list(counters.index) + [None],
            "n": list(counters.astype("int64").values) + [0],
            "rows": [0] * len(counters) + [total],
        })
    return summarise


def heavy_hitter_counts(df: DataFrame, item: str, k: int) -> DataFrame:
    """``item, n_est, total`` where ``n_est`` undercounts by at most ``total / (k + 1)``.

    ``item`` must be a string column; nulls are ignored. The summaries are
    computed once; their merged table (at most ``k`` rows per task) also
    yields the total.
    """
    items = df.select(F.col(item).cast("string").alias(item)).filter(F.col(item).isNotNull())
    schema = f"`{item}` string, n bigint, rows bigint"
    summaries = items.mapInPandas(_misra_gries(k, item), schema)
    merged = summaries.groupBy(item).agg(F.sum("n").alias("n_est"), F.sum("rows").alias("_rows"))
    with_total = merged.withColumn("total", F.sum("_rows").over(Window.partitionBy()))
    return with_total.filter(F.col(item).isNotNull()).select(item, "n_est", "total")


def distinct_estimate(col: str | Column, lg_k: int = 14) -> Column:
    """Aggregate: estimated number of distinct values (HLL, about 0.8% error at lg_k=14)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
