"""Streaming aggregates kept current in update mode, and message de-duplication.

Update-mode aggregates emit, per micro-batch, the groups that changed. Each
batch's updates are written under their batch id; the current value of a
group is its row from the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import split_fields
from eddy.operators import windows


def words_stream(lines: DataFrame, *columns: str, line: str = "line") -> DataFrame:
    """One row per word of comma-separated lines, with its position and the named columns of its line."""
    return lines.select(*columns, F.posexplode(split_fields(F.col(line))).alias("pos", "word"))


def word_totals_stream(lines: DataFrame, line: str = "line") -> DataFrame:
    """Running totals per word over a stream of comma-separated lines (update mode)."""
    return words_stream(lines, line=line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def readings_window_stats_stream(readings: DataFrame, delay: str | None = None) -> DataFrame:
    """Per key and 10 s arrival window: rows, values, total, min, max (update mode).

    Files may come in any order of arrival time, so every window stays open and the state grows
    with their number. With a ``delay``, windows that lie further back are closed, and their later readings are lost.
    """
    readings = readings.withWatermark("arrived_at", delay) if delay else readings
    out = windows.windowed(readings, ["key"], "arrived_at", 10).agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("values"),
        F.sum(F.col("value").cast("bigint")).alias("total"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    return out.withColumn("avg", F.try_divide(F.col("total").cast("double"), F.col("values")))


def dedupe_messages(stream: DataFrame, *key: str) -> DataFrame:
    """Drop repeats of a message seen earlier in the stream, also across restarts; by ``msg_offset`` unless told."""
    return stream.dropDuplicates(list(key) or ["msg_offset"])
