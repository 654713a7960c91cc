"""Event streams judged exactly: watermark trace, late split, window listings and sessions.

Spark's own late-row filter lags by a micro-batch and only counts what it
drops, so these jobs run the batch plans on every micro-batch. A batch gets the largest event time
of those before it, and rows of windows still open, from what the last batch left
(:class:`~eddy.streaming.state.Carried`); it lists and reads nothing older.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import split_fields
from eddy.operators import lateness, records, scans, windows
from eddy.streaming.state import Carried

Emit = Callable[..., DataFrame]
#: Takes the valid events, the largest event time before and after the batch in milliseconds, and the batch's id.
Step = Callable[[DataFrame, Column, int | None, int], None]


def event_batches(root: str, emit: Emit, step: Step):
    """Handler that parses event messages, writes rejected ones to ``quarantine`` and runs ``step`` on the others."""
    newest = Carried(root, "newest", "max_ms long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = records.parse_timed_events(batch)
        # Several passes follow, of which only the first reads text, that of rejected lines.
        text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        parsed = parsed.select("msg_offset", text, "key", "epoch_ms", "reason").persist()
        emit(records.quarantined(parsed, "event"), batch_id, "quarantine")
        before = newest.after(spark, batch_id - 1).agg(F.max("max_ms")).first()[0]
        top = max((t for t in (before, parsed.agg(F.max("epoch_ms")).first()[0]) if t is not None), default=None)
        events = records.valid(parsed).select("msg_offset", "key", "epoch_ms", F.timestamp_millis("epoch_ms").alias("ts"))
        step(events, F.lit(before).cast("long"), top, batch_id)
        newest.write(batch_id, spark.createDataFrame([(top,)], "max_ms long").coalesce(1))
        parsed.unpersist()

    return handle


def trace_step(emit: Emit, delay_ms: int = 10_000) -> Step:
    """Trace the watermark after every event."""
    def step(events: DataFrame, before: Column, top: int | None, batch_id: int) -> None:
        traced = lateness.watermark_trace(events, scans.offset_chunk("msg_offset"), delay_ms, seed_ms=before)
        emit(traced.select("msg_offset", "key", "ts", "max_ts", "watermark"), batch_id)

    return step


def split_step(emit: Emit, size_ms: int = 3_000, delay_ms: int = 10_000) -> Step:
    """Write on-time and late events to the tables ``on_time`` and ``late``."""
    def step(events: DataFrame, before: Column, top: int | None, batch_id: int) -> None:
        labelled = lateness.label_late(events, scans.offset_chunk("msg_offset"), size_ms, delay_ms, seed_ms=before)
        labelled = labelled.select("msg_offset", "key", "ts", "window_start", "is_late").persist()
        for name, rows in zip(("on_time", "late"), lateness.split_late(labelled), strict=True):
            emit(rows, batch_id, name)
        labelled.unpersist()

    return step


def _open_rows(root: str) -> Carried:
    return Carried(root, "open", "key string, window_start timestamp, window_end timestamp, msg_offset long, ts timestamp")


def listing_step(root: str, emit: Emit, size_ms: int = 3_000, delay_ms: int = 10_000) -> Step:
    """List a key's events per window once the watermark has closed it; late ones go to ``late``.

    A window whose ``end - 1 ms`` is at or below the watermark after the batch can take no more
    rows. The rows of other windows are carried over.
    """
    opened = _open_rows(root)

    def step(events: DataFrame, before: Column, top: int | None, batch_id: int) -> None:
        labelled = lateness.label_late(events, scans.offset_chunk("msg_offset"), size_ms, delay_ms, seed_ms=before).persist()
        on_time, late = lateness.split_late(labelled)
        emit(late.select("msg_offset", "key", "ts", "window_start", "window_end", "max_ts_before", F.lit("late").alias("label")), batch_id, "late")
        columns = ["key", "window_start", "window_end", "msg_offset", "ts"]
        rows = on_time.select(columns).unionByName(opened.after(events.sparkSession, batch_id - 1)).persist()
        closed = F.lit(False) if top is None else F.unix_millis("window_end") - 1 <= top - delay_ms
        emit(lateness.list_window_events(rows.filter(closed)), batch_id)
        opened.write(batch_id, rows.filter(~closed))
        rows.unpersist()
        labelled.unpersist()

    return step


def last_windows(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame:
    """Listings of the windows still open after ``batch_id``, if no more rows come."""
    return lateness.list_window_events(_open_rows(root).after(spark, batch_id))


def _open_counts(root: str) -> Carried:
    return Carried(root, "open", "key string, start_ms long, n long")


def _counted_windows(counts: DataFrame, size_ms: int) -> DataFrame:
    """Add up partial counts per key and window."""
    return counts.groupBy("key", "start_ms").agg(F.sum("n").alias("n")).select(
        "key", F.timestamp_millis("start_ms").alias("window_start"), F.timestamp_millis(F.col("start_ms") + size_ms).alias("window_end"), "n")


def sliding_step(root: str, emit: Emit, size_ms: int = 10_000, slide_ms: int = 5_000, delay_ms: int = 5_000) -> Step:
    """Events per key and sliding window, each window emitted once the watermark has passed its end.

    The watermark moves between batches: an event is left out of the windows that were closed before its batch.
    Only the counts of windows still open are carried over.
    """
    opened = _open_counts(root)

    def step(events: DataFrame, before: Column, top: int | None, batch_id: int) -> None:
        end = F.col("start_ms") + size_ms
        starts = lateness.sliding_starts_ms(F.col("epoch_ms"), size_ms, slide_ms)
        fresh = events.select("key", F.explode(starts).alias("start_ms"), F.lit(1).cast("long").alias("n"))
        fresh = fresh.filter(before.isNull() | (end > before - delay_ms))
        counts = fresh.unionByName(opened.after(events.sparkSession, batch_id - 1))
        closed = F.lit(False) if top is None else end <= top - delay_ms
        emit(_counted_windows(counts.filter(closed), size_ms), batch_id)
        opened.write(batch_id, counts.filter(~closed).groupBy("key", "start_ms").agg(F.sum("n").alias("n")))

    return step


def last_sliding_counts(spark: SparkSession, root: str, batch_id: int | None, size_ms: int = 10_000) -> DataFrame:
    """Counts of the sliding windows still open after ``batch_id``, if no more rows come."""
    return _counted_windows(_open_counts(root).after(spark, batch_id), size_ms)


def _open_sessions(root: str, key: str) -> Carried:
    return Carried(root, "open", f"{key} string, s timestamp, e timestamp, n long")


def _session_columns(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(key, F.col("s").alias("session_start"), F.col("e").alias("session_end"), F.col("n").cast("long").alias("n"))


def _close_sessions(opened: Carried, emit: Emit, rows: DataFrame, key: str, time: str, gap_s: float, closed: Column, batch_id: int) -> None:
    """Join the sessions of ``rows`` with open ones, emit those that are ``closed`` and carry the others over."""
    fresh = windows.sessions(rows, [key], time, gap_s).select(key, F.col("session_start").alias("s"), F.col("session_end").alias("e"), "n")
    merged = windows.merge_session_pieces(fresh.unionByName(opened.after(rows.sparkSession, batch_id - 1)), [key]).persist()
    emit(_session_columns(merged.filter(closed), key), batch_id)
    opened.write(batch_id, merged.filter(~closed))
    merged.unpersist()


def session_step(root: str, emit: Emit, gap_s: float = 5, delay_ms: int = 10_000) -> Step:
    """Event-time sessions per key, each emitted once the watermark has passed its end.

    An event is dropped as late when its time is at most ``M - delay``, ``M``
    being the largest earlier event time of any key.
    """
    opened = _open_sessions(root, "key")

    def step(events: DataFrame, before: Column, top: int | None, batch_id: int) -> None:
        traced = lateness.with_max_before(events, scans.offset_chunk("msg_offset"), seed_ms=before)
        on_time = traced.filter(F.col("max_before_ms").isNull() | (F.col("epoch_ms") > F.col("max_before_ms") - delay_ms))
        closed = F.lit(False) if top is None else F.unix_micros("e") <= (top - delay_ms) * 1000
        _close_sessions(opened, emit, on_time, "key", "ts", gap_s, closed, batch_id)

    return step


def word_session_batches(root: str, emit: Emit, gap_s: float = 5):
    """Handler for sessions of words by arrival, each emitted once its word has been absent for ``gap_s``.

    Lines must come in the order of ``arrived_at``. A session that ends just when the last line arrived can still go on.
    """
    opened, newest = _open_sessions(root, "word"), Carried(root, "newest", "arrived_at timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("arrived_at", "line").persist()
        top = lines.select("arrived_at").unionByName(newest.after(batch.sparkSession, batch_id - 1)).agg(F.max("arrived_at").alias("arrived_at")).persist()
        latest = top.select(F.unix_micros("arrived_at")).first()[0]
        words = lines.select("arrived_at", F.explode(split_fields(F.col("line"))).alias("word"))
        closed = F.lit(False) if latest is None else F.unix_micros("e") < latest
        _close_sessions(opened, emit, words, "word", "arrived_at", gap_s, closed, batch_id)
        newest.write(batch_id, top)
        top.unpersist()
        lines.unpersist()

    return handle


def last_sessions(spark: SparkSession, root: str, batch_id: int | None, key: str = "key") -> DataFrame:
    """The sessions still open after ``batch_id``, if no more rows come."""
    return _session_columns(_open_sessions(root, key).after(spark, batch_id), key)
