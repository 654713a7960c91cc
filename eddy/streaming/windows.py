"""Time windows on live streams with Spark's built-in watermark handling.

Processing-time windows take the arrival column (``current_timestamp()`` on a
live source); they are re-emitted in update mode whenever they change.
Event-time windows use a bounded-disorder watermark and are emitted once in
append mode when the watermark passes their end; Spark drops rows older than
the watermark of the previous micro-batch. For the exact row-by-row lateness
rule use :mod:`eddy.streaming.events` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.windows import windowed


def processing_time(df: DataFrame, name: str = "arrived_at") -> DataFrame:
    """Stamp each row with the micro-batch's processing time."""
    return df.withColumn(name, F.current_timestamp())


def sliding_counts_stream(df: DataFrame, keys: list[str], time: str, size_s: float,
                          slide_s: float | None = None, delay: str = "0 seconds",
                          *aggs: Column) -> DataFrame:
    """Keyed counts (and ``aggs``) per window; use update mode for processing time."""
    measures = aggs or (F.count(F.lit(1)).alias("n"),)
    return windowed(df.withWatermark(time, delay), keys, time, size_s, slide_s).agg(*measures)


def tumbling_first_stream(df: DataFrame, time: str, label: str, order: Column, size_s: float,
                          delay: str = "0 seconds") -> DataFrame:
    """Un-keyed tumbling count of all rows, labelled with the window's first ``label``."""
    return windowed(df.withWatermark(time, delay), [], time, size_s).agg(
        F.min_by(label, order).alias(f"first_{label}"), F.count(F.lit(1)).alias("n")
    )


def session_counts_stream(df: DataFrame, keys: list[str], time: str, gap_s: float,
                          delay: str = "0 seconds") -> DataFrame:
    """Keyed session counts, appended once the watermark closes a session."""
    gap = f"{int(round(gap_s * 1_000_000))} microseconds"
    grouped = df.withWatermark(time, delay).groupBy(*keys, F.session_window(time, gap).alias("_s"))
    return grouped.agg(F.count(F.lit(1)).alias("n")).select(
        *keys, F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"), "n"
    )
