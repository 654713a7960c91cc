"""Event-time watermarks and late rows, judged row by row in arrival order.

The watermark after a row is the largest event time seen so far, of any key,
minus the allowed delay. A row is late when its window has already closed:
``window_end - 1 ms <= M - delay``, with ``M`` the largest event time of the
earlier rows (and at least the epoch). The running maximum is a global ordered
scan; :func:`eddy.operators.scans.max_before` computes it in two levels, so
no task ever scans more than one chunk of the feed.

Times are handled as epoch milliseconds (``epoch_ms``) so that the rule is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.timefmt import clock_hms
from eddy.operators.scans import max_before


def with_event_time(df: DataFrame, ts: str, delay: str) -> DataFrame:
    """Declare ``ts`` as the event time with a bounded-disorder watermark of ``delay``.

    The column is cast to TIMESTAMP (a TIMESTAMP_NTZ column is read as UTC
    wall time by a UTC session). On streams, windowed aggregates then close
    windows and drop rows older than the watermark; on batches this is a no-op.
    """
    return df.withColumn(ts, F.col(ts).cast("timestamp")).withWatermark(ts, delay)


def with_max_before(events: DataFrame, chunk: Column, order: str = "msg_offset",
                    epoch_ms: str = "epoch_ms", seed_ms: Column | None = None) -> DataFrame:
    """Add ``max_before_ms``: the largest event time of strictly earlier rows (null if none).

    ``seed_ms`` carries the maximum of rows before ``events`` (earlier micro-batches).
    """
    return max_before(events, order, epoch_ms, chunk, name="max_before_ms", seed=seed_ms)


def watermark_trace(events: DataFrame, chunk: Column, delay_ms: int = 10_000,
                    order: str = "msg_offset", epoch_ms: str = "epoch_ms",
                    seed_ms: Column | None = None) -> DataFrame:
    """Add ``max_ts`` (largest of the epoch and this and earlier event times) and ``watermark``."""
    traced = with_max_before(events, chunk, order, epoch_ms, seed_ms)
    max_ms = F.greatest(F.lit(0).cast("bigint"), F.col("max_before_ms"), F.col(epoch_ms))
    return traced.withColumn("max_ts", F.timestamp_millis(max_ms)).withColumn(
        "watermark", F.timestamp_millis(max_ms - delay_ms)
    ).drop("max_before_ms")


def window_start_ms(epoch_ms: Column, size_ms: int) -> Column:
    """Epoch-aligned window start, in milliseconds, of the window holding ``epoch_ms``."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(size_ms))


def sliding_starts_ms(epoch_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """The starts, in milliseconds, of all sliding windows that hold ``epoch_ms``."""
    last_start = window_start_ms(epoch_ms, slide_ms)
    first_start = window_start_ms(epoch_ms - size_ms, slide_ms) + slide_ms
    # Windows shorter than their slide leave gaps, where a row has none.
    return F.when(first_start <= last_start, F.sequence(first_start, last_start, F.lit(slide_ms).cast("bigint")))


def label_late(events: DataFrame, chunk: Column, size_ms: int = 3_000, delay_ms: int = 10_000,
               order: str = "msg_offset", epoch_ms: str = "epoch_ms",
               seed_ms: Column | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``max_ts_before`` and ``is_late``.

    ``max_ts_before`` is the largest of the epoch and the earlier event times.
    """
    traced = with_max_before(events, chunk, order, epoch_ms, seed_ms)
    start = window_start_ms(F.col(epoch_ms), size_ms)
    m = F.greatest(F.lit(0).cast("bigint"), F.col("max_before_ms"))
    return traced.select(
        "*",
        F.timestamp_millis(start).alias("window_start"),
        F.timestamp_millis(start + size_ms).alias("window_end"),
        F.timestamp_millis(m).alias("max_ts_before"),
        (start + size_ms - 1 <= m - delay_ms).alias("is_late"),
    ).drop("max_before_ms")


def split_late(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The on-time rows and the late rows of a frame labelled by :func:`label_late`."""
    return labelled.filter(~F.col("is_late")), labelled.filter(F.col("is_late"))


def sliding_counts_with_delay(events: DataFrame, chunk: Column, key: str = "key",
                              size_ms: int = 10_000, slide_ms: int = 5_000, delay_ms: int = 5_000,
                              order: str = "msg_offset", epoch_ms: str = "epoch_ms") -> DataFrame:
    """Keyed sliding-window row counts; a row is left out of a window that has closed.

    Each window is judged on its own: a row counts in window ``[s, s + size)``
    unless ``s + size <= M - delay``, with ``M`` the largest earlier event time.
    Windows start at multiples of ``slide_ms``, whatever their size.
    """
    traced = with_max_before(events, chunk, order, epoch_ms)
    starts = sliding_starts_ms(F.col(epoch_ms), size_ms, slide_ms)
    spread = traced.select(key, "max_before_ms", F.explode(starts).alias("_start"))
    closed = (F.col("_start") + size_ms) <= (F.col("max_before_ms") - delay_ms)
    counted = spread.filter(F.col("max_before_ms").isNull() | ~closed)
    return counted.groupBy(key, "_start").agg(F.count(F.lit(1)).alias("n")).select(
        key, F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"), "n",
    )


def list_window_events(on_time: DataFrame) -> DataFrame:
    """Per key and window, the events in arrival order, their count and their text.

    ``on_time`` carries ``key, window_start, window_end, msg_offset, ts``. The
    text is ``[(key,epoch_ms)|HH:mm:ss, ...]`` with clock times in UTC.
    """
    listed = on_time.groupBy("key", "window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.struct("msg_offset", "ts"))).alias("events"),
        F.count(F.lit(1)).alias("n"),
    )

    def item(e: Column) -> Column:
        return F.concat(
            F.lit("("), F.col("key"), F.lit(","), F.unix_millis(e["ts"]).cast("string"), F.lit(")|"),
            clock_hms(e["ts"]),
        )

    text = F.concat(F.lit("["), F.array_join(F.transform("events", item), ", "), F.lit("]"))
    return listed.select("key", "window_start", "window_end", "events", "n", text.alias("text"))
