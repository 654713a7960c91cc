"""Live-stream jobs over the feed tables.

Each job reads its feed as a stream (the table's files are the stream's
input), keeps a checkpoint and its tables under a root folder and returns its result.
Running a job again with the same ``root`` resumes from its checkpoint and
only processes new files. Keyword arguments go to :class:`~eddy.streaming.runner.LiveRun`: where the root is,
whether the job goes on with new input, and which state store Spark uses. Messages that a parser rejects are
kept in the table ``quarantine`` under the root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import keyed as windows_by_count
from eddy.operators import records
from eddy.operators.joins import with_result_text
from eddy.operators.windows import windowed
from eddy.plans import feeds
from eddy.plans.words import line_tasks, spread_lines
from eddy.sources.tables import read_table
from eddy.streaming import aggregates, events, keyed, orders
from eddy.streaming.runner import LiveRun

QUARANTINE_SCHEMA = "feed string, msg_offset long, line string, reason string"


def stream_dedupe_messages(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Every event message once, repeats in later micro-batches or after restarts dropped."""
    run = LiveRun(spark, data_dir, "stream_dedupe_messages", **how)
    run.batches(aggregates.dedupe_messages(run.feed(feeds.EVENT_FEED, "msg_offset", "arrived_at", "line")), run.emit)
    return run.output("msg_offset long, arrived_at timestamp, line string")


# Totals and count windows


def stream_keyed_running_sum(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Per-reading running total and count per key, carried across micro-batches."""
    run = LiveRun(spark, data_dir, "stream_keyed_running_sum", **how)
    run.batches(run.feed(feeds.KEYED_READINGS), keyed.running_sum_batches(run.root, run.emit, "key", "value", "seq"))
    return run.output("seq long, key long, total long, count long")


def _newest_readings(run: LiveRun, keep: int, fire) -> None:
    run.batches(run.feed(feeds.KEYED_READINGS), keyed.newest_rows_batches(run.root, run.emit, "key", "value", "seq", keep, fire))


def stream_keyed_average_of_three(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Average of every complete batch of three readings per key, on a stream."""
    run = LiveRun(spark, data_dir, "stream_keyed_average_of_three", **how)
    _newest_readings(run, 3, keyed.count_windows("key", 3, keyed.average()))
    return run.output("key long, batch long, avg double")


def stream_keyed_concat_of_three(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Every complete batch of three readings per key as text, such as ``30 - 5 - 100``, on a stream."""
    run = LiveRun(spark, data_dir, "stream_keyed_concat_of_three", **how)
    _newest_readings(run, 3, keyed.count_windows("key", 3, keyed.joined_text()))
    return run.output("key long, batch long, joined string")


def stream_keyed_sliding_sum_of_three(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """On every second reading of a key, the sum of its newest three, on a stream."""
    run = LiveRun(spark, data_dir, "stream_keyed_sliding_sum_of_three", **how)
    _newest_readings(run, 3, keyed.sliding_sums("key", 3, 2))
    return run.output("key long, rn long, total long")


def stream_word_count_windows(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Each word fires on every third occurrence and starts again; incomplete windows wait for later lines."""
    run = LiveRun(spark, data_dir, "stream_word_count_windows", **how)
    run.batches(run.feed(feeds.WORD_FEED, "line"),
                keyed.occurrence_windows_batches(run.root, run.emit, windows_by_count.occurrence_batches))
    return run.output("word string, batch long, total long")


def stream_word_count_slides(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Each word fires on every second occurrence and counts its newest three."""
    run = LiveRun(spark, data_dir, "stream_word_count_slides", **how)
    run.batches(run.feed(feeds.WORD_FEED, "line"),
                keyed.occurrence_windows_batches(run.root, run.emit, windows_by_count.occurrence_slides))
    return run.output("word string, rn long, total long")


# Orders


def _order_streams(run: LiveRun) -> tuple[DataFrame, DataFrame]:
    """Both order feeds parsed, rejected messages included; messages may repeat."""
    columns = ("msg_offset", "logged_at", "line")
    return records.parse_items(run.feed(feeds.ITEM_FEED, *columns)), records.parse_details(run.feed(feeds.DETAIL_FEED, *columns))


def _rejects(**parsed: DataFrame) -> DataFrame:
    """Rejected messages of several parsed feeds, each once however often it is delivered."""
    first, *others = [records.quarantined(rows, feed) for feed, rows in parsed.items()]
    for rows in others:
        first = first.unionByName(rows)
    return aggregates.dedupe_messages(first, "feed", "msg_offset")


def _live_pairs(run: LiveRun, then=None) -> None:
    items, details = _order_streams(run)
    valid = [aggregates.dedupe_messages(records.valid(rows)) for rows in (items, details)]
    run.batches(orders.tagged_orders(*valid), orders.pair_batches(run.root, run.emit, then), rejects=_rejects(item=items, detail=details))


def stream_order_pairing(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """The one-slot order pairing on live feeds that may advance unevenly, stored rows kept across restarts."""
    run = LiveRun(spark, data_dir, "stream_order_pairing", **how)
    _live_pairs(run)
    pairs = run.output(orders.PAIR_SCHEMA).unionByName(orders.last_pairs(spark, run.root, run.last_batch()))
    return with_result_text(pairs).select("item_offset", "detail_offset", "order_id", "result")


def stream_order_result_upsert(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """A result table with the latest pair of every order id, into which each micro-batch merges its pairs."""
    run = LiveRun(spark, data_dir, "stream_order_result_upsert", **how)
    _live_pairs(run, orders.merge_results(run.root))
    return orders.current_results(spark, run.root, run.last_batch()).select("order_id", "result", "item_offset", "detail_offset")


def stream_order_join(spark: SparkSession, data_dir: str, max_wait: str | None = None, **how) -> DataFrame:
    """Stream-stream inner join of items and details, each match emitted once.

    Rows wait for ever for a partner, or as long as ``max_wait``, such as ``"2 hours"``.
    """
    run = LiveRun(spark, data_dir, "stream_order_join", **how)
    items, details = _order_streams(run)
    valid = [aggregates.dedupe_messages(records.valid(rows)) for rows in (items, details)]
    run.batches(orders.join_orders_stream(*valid, max_wait), run.emit, rejects=_rejects(item=items, detail=details))
    return run.output("item_offset long, detail_offset long, order_id string, product_name string, price double, create_time string, address string")


def stream_overdue_orders(spark: SparkSession, data_dir: str, wait_s: float = 3600, **how) -> DataFrame:
    """Orders whose item or detail has waited for its other half for more than ``wait_s`` seconds, each reported once."""
    run = LiveRun(spark, data_dir, "stream_overdue_orders", **how)
    run.batches(orders.first_times(*_order_streams(run)), orders.overdue_batches(run.root, run.emit, wait_s), "update")
    return run.output(orders.OVERDUE_SCHEMA).unionByName(orders.last_overdue(spark, run.root, run.last_batch(), wait_s))


def stream_bad_line_quarantine(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Every message of the order and event feeds that its parser rejects, written once as it arrives."""
    run = LiveRun(spark, data_dir, "stream_bad_line_quarantine", **how)
    items, details = _order_streams(run)
    timed = records.parse_timed_events(run.feed(feeds.EVENT_FEED, "msg_offset", "line"))
    run.batches(_rejects(item=items, detail=details, event=timed), run.emit)
    return run.output(QUARANTINE_SCHEMA)


# Events


def _event_batches(run: LiveRun, step: events.Step) -> None:
    run.batches(aggregates.dedupe_messages(run.feed(feeds.EVENT_FEED, "msg_offset", "line")), events.event_batches(run.root, run.emit, step))


def stream_split_late(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Exact late split on a live event stream: two tables, returned together with ``is_late``."""
    run = LiveRun(spark, data_dir, "stream_split_late", **how)
    _event_batches(run, events.split_step(run.emit))
    schema = "msg_offset long, key string, ts timestamp, window_start timestamp, is_late boolean"
    return run.output(schema, "on_time").unionByName(run.output(schema, "late"))


def stream_watermark_trace(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Running event-time maximum and watermark for every row of a live event stream."""
    run = LiveRun(spark, data_dir, "stream_watermark_trace", **how)
    _event_batches(run, events.trace_step(run.emit))
    return run.output("msg_offset long, key string, ts timestamp, max_ts timestamp, watermark timestamp")


def stream_event_sessions(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Event-time sessions (5 s gap, 10 s delay) on a live stream; the end of input closes all."""
    run = LiveRun(spark, data_dir, "stream_event_sessions", **how)
    _event_batches(run, events.session_step(run.root, run.emit))
    closed = run.output("key string, session_start timestamp, session_end timestamp, n long")
    return closed.unionByName(events.last_sessions(spark, run.root, run.last_batch()))


def stream_event_window_listing(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Per-key 3 s event-time windows on a live stream, listed once the 10 s watermark closes them.

    Late rows go to the ``late`` table under the root; the end of input
    closes every window still open.
    """
    run = LiveRun(spark, data_dir, "stream_event_window_listing", **how)
    _event_batches(run, events.listing_step(run.root, run.emit))
    closed = run.output("key string, window_start timestamp, window_end timestamp, "
                        "events array<struct<msg_offset: bigint, ts: timestamp>>, n long, text string")
    return closed.unionByName(events.last_windows(spark, run.root, run.last_batch()))


def stream_delayed_event_sliding(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Events per key in 10 s windows every 5 s, each reported once when a 5 s watermark has passed it.

    The watermark moves between micro-batches, so a row can still count that a watermark moved after
    every row would drop; none is dropped that would be on time. The end of input closes all windows.
    """
    run = LiveRun(spark, data_dir, "stream_delayed_event_sliding", **how)
    _event_batches(run, events.sliding_step(run.root, run.emit))
    closed = run.output("key string, window_start timestamp, window_end timestamp, n long")
    return closed.unionByName(events.last_sliding_counts(spark, run.root, run.last_batch()))


# Words and readings in windows of arrival


def stream_readings_window_stats(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """10 s arrival-window summaries per key kept current in update mode."""
    run = LiveRun(spark, data_dir, "stream_readings_window_stats", **how)
    run.batches(aggregates.readings_window_stats_stream(run.feed(feeds.KEYED_READINGS)).drop("window_end"), run.emit, "update")
    return run.newest_updates("key long, window_start timestamp, rows long, values long, total long, min_value int, max_value int, avg double",
                              ["key", "window_start"])


def resumable_word_count_job(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Checkpointed running word count; resuming from its root continues the totals."""
    run = LiveRun(spark, data_dir, "resumable_word_count", **how)
    run.batches(aggregates.word_totals_stream(run.feed(feeds.WORD_FEED)), run.emit, "update")
    return run.newest_updates("word string, n long", ["word"])


def stream_word_tumbling_totals(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """All words per 5 s window of arrival with the window's first word, reported again whenever a window changes."""
    run = LiveRun(spark, data_dir, "stream_word_tumbling_totals", **how)
    words = aggregates.words_stream(run.feed(feeds.WORD_FEED), "msg_offset", "arrived_at")
    totals = windowed(words, [], "arrived_at", 5).agg(F.min_by("word", F.struct("msg_offset", "pos")).alias("first_word"), F.count(F.lit(1)).alias("n"))
    run.batches(totals, run.emit, "update")
    return run.newest_updates("window_start timestamp, window_end timestamp, first_word string, n long", ["window_start"])


def stream_word_sliding_counts(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Count per word in 10 s windows of arrival every 5 s, reported again whenever it changes."""
    run = LiveRun(spark, data_dir, "stream_word_sliding_counts", **how)
    # A stream can't be measured before it runs; the lines stored so far tell how much text its first batch may hold.
    lines = spread_lines(run.feed(feeds.WORD_FEED), line_tasks(read_table(spark, data_dir, feeds.WORD_FEED)))
    words = aggregates.words_stream(lines, "arrived_at")
    run.batches(windowed(words, ["word"], "arrived_at", 10, 5).agg(F.count(F.lit(1)).alias("n")), run.emit, "update")
    return run.newest_updates("word string, window_start timestamp, window_end timestamp, n long", ["word", "window_start"])


def stream_word_session_counts(spark: SparkSession, data_dir: str, **how) -> DataFrame:
    """Sessions per word by arrival, each reported once its word has been absent for 5 s."""
    run = LiveRun(spark, data_dir, "stream_word_session_counts", **how)
    run.batches(run.feed(feeds.WORD_FEED), events.word_session_batches(run.root, run.emit))
    closed = run.output("word string, session_start timestamp, session_end timestamp, n long")
    return closed.unionByName(events.last_sessions(spark, run.root, run.last_batch(), "word"))
