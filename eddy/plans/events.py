"""Timed-event jobs: watermarks, late rows, event-time windows and profiles.

Events are the valid ``key,epoch_ms`` lines of the event feed, one per
message, in arrival order ``msg_offset``. Lateness follows the rule of
:mod:`eddy.operators.lateness`: 3 s windows and a 10 s delay by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.parsing import strip_control, whole_decimal
from eddy.functions.timefmt import hour_start, millis_between, utc_date
from eddy.operators import lateness, records, scans, sketches, topk, windows
from eddy.plans import feeds
from eddy.session import new_scratch_path
from eddy.sinks.tables import merge_latest, overwrite_partitions, write_table

WINDOW_MS = 3_000
DELAY_MS = 10_000


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``msg_offset, arrived_at, key, epoch_ms, ts`` of the valid events, and the ``chunk`` of offsets that shares a task."""
    return feeds.valid_events(spark, data_dir).select("msg_offset", "arrived_at", "key", "epoch_ms", "ts", "chunk")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with ``window_start, window_end, max_ts_before, is_late``."""
    return lateness.label_late(events(spark, data_dir), F.col("chunk"), WINDOW_MS, DELAY_MS)


def _side_folder(spark: SparkSession, data_dir: str, side_outputs: str | None) -> str:
    """The folder of side outputs (a new one by default), with the rejected lines in its table ``quarantine``."""
    folder = feeds.side_folder(spark, side_outputs, "events")
    write_table(feeds.rejects(spark, data_dir, "event"), f"{folder}/quarantine")
    return folder


def parse_timed_events(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """Valid events as ``msg_offset, key, epoch_ms, ts``; rejected lines go to the side output ``quarantine``."""
    _side_folder(spark, data_dir, side_outputs)
    return events(spark, data_dir).select("msg_offset", "key", "epoch_ms", "ts")


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event: the largest event time so far (any key) and the watermark 10 s behind."""
    traced = lateness.watermark_trace(events(spark, data_dir), F.col("chunk"), DELAY_MS)
    return traced.select("msg_offset", "key", "ts", "max_ts", "watermark")


def split_late(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """Every event labelled on time or late under the 3 s window / 10 s watermark rule.

    The two streams are written to the tables ``on_time`` and ``late`` under ``side_outputs``, or a
    new folder, and returned together.
    """
    lab = labelled(spark, data_dir).select(
        "msg_offset", "key", "ts", "window_start", "max_ts_before", "is_late"
    ).persist()
    folder = feeds.side_folder(spark, side_outputs, "split-late")
    on_time, late = (write_table(rows, f"{folder}/{name}") for rows, name in zip(lateness.split_late(lab), ("on_time", "late"), strict=True))
    lab.unpersist()
    return on_time.unionByName(late)


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the events whose window is still open when they arrive."""
    on_time, _ = lateness.split_late(labelled(spark, data_dir))
    return on_time.select("msg_offset", "key", "ts", "window_start")


def clock_watermark(spark: SparkSession, data_dir: str, lag_s: int = 5) -> DataFrame:
    """Events flagged when their time is already behind ``arrived_at - lag``."""
    e = events(spark, data_dir)
    wm = F.col("arrived_at") - F.expr(f"INTERVAL {lag_s} SECONDS")
    return e.select("msg_offset", "key", "ts", "arrived_at", wm.alias("watermark")).withColumn(
        "is_behind", F.col("ts") <= F.col("watermark")
    )


def _on_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    on_time, _ = lateness.split_late(labelled(spark, data_dir))
    return on_time


def _watermarked(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write every event with its window and the watermark after it to the side output ``watermarks``; returns it."""
    after = F.greatest("max_ts_before", "ts")
    rows = labelled(spark, data_dir).select(
        "msg_offset", "key", "ts", "window_start", "window_end", "max_ts_before", "is_late",
        after.alias("max_ts"), F.timestamp_millis(F.unix_millis(after) - DELAY_MS).alias("watermark"))
    return write_table(rows, f"{folder}/watermarks")


def event_window_listing_job(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """Per key and 3 s window, the on-time events in arrival order, counted and as text.

    Under ``side_outputs``, or a new folder, rejected lines go to the table ``quarantine`` and the watermark
    after every event to ``watermarks``.
    """
    on_time, _ = lateness.split_late(_watermarked(spark, data_dir, _side_folder(spark, data_dir, side_outputs)))
    return lateness.list_window_events(on_time)


def event_window_late_output_job(spark: SparkSession, data_dir: str,
                                 side_outputs: str | None = None) -> DataFrame:
    """The late side output of the listing job: late events with their window and ``M``.

    Under ``side_outputs``, or a new folder, the on-time windows of :func:`event_window_listing_job`
    go to the table ``windows``, the late rows labelled ``late`` to ``late``, rejected
    lines to ``quarantine`` and the watermark after every event to ``watermarks``.
    """
    folder = _side_folder(spark, data_dir, side_outputs)
    on_time, late = lateness.split_late(_watermarked(spark, data_dir, folder))
    write_table(lateness.list_window_events(on_time), f"{folder}/windows")
    columns = ["msg_offset", "key", "ts", "window_start", "window_end", "max_ts_before"]
    return write_table(late.select(*columns, F.lit("late").alias("label")), f"{folder}/late").select(columns)


def watermark_delay_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events each watermark delay in whole seconds would lose from their 3 s windows.

    ``needed`` events are on time from this delay on, ``late`` ones only with a longer delay.
    """
    behind = F.unix_millis("max_ts_before") - F.unix_millis("window_end") + 1
    delay = F.when(behind < 0, 0).otherwise(F.floor(behind / 1000) + 1).cast("bigint")
    counts = labelled(spark, data_dir).groupBy(delay.alias("delay_s")).agg(F.count("*").alias("needed")).withColumn("all", F.lit(1))
    summed = scans.running_sums(counts, ["all"], ["delay_s"], scans.offset_chunk("delay_s"), {"on_time": F.col("needed")}, with_totals=True)
    late = F.col("on_time_total") - F.col("on_time")
    return summed.select("delay_s", "needed", late.alias("late"), (late / F.col("on_time_total")).alias("late_share"))


def rejected_event_replay_job(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """Rejected event messages read with looser rules, to replay those whose time is still clear.

    Bars part fields like commas, and the time may be padded or written as any decimal number that is a whole number of
    milliseconds. Recovered events go to the table ``replay`` under ``side_outputs``, or a new folder, the others
    to ``quarantine``; a rerun replaces both.
    """
    field = F.split("line", "[,|]", -1)
    number = whole_decimal(strip_control(F.get(field, 1)))
    rows = feeds.rejects(spark, data_dir, "event").withColumn(
        "epoch_ms", F.when(number.between(records.MIN_EPOCH_MS, records.MAX_EPOCH_MS), number)).persist()
    recovered = F.col("epoch_ms").isNotNull()
    out = rows.select("msg_offset", recovered.alias("recovered"), F.when(recovered, F.get(field, 0)).alias("key"), "epoch_ms",
                      F.timestamp_millis("epoch_ms").alias("ts"))
    folder = feeds.side_folder(spark, side_outputs, "event-replay")
    replay = write_table(out.filter("recovered"), f"{folder}/replay")
    kept = write_table(rows.filter(~recovered).select("msg_offset", "line", "reason"), f"{folder}/quarantine")
    rows.unpersist()
    return replay.unionByName(kept.select("msg_offset", F.lit(False).alias("recovered")), allowMissingColumns=True)


def event_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 3 s window: on-time events, first and last event time."""
    return _on_time_windows(spark, data_dir).groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def event_window_counts_to_table(spark: SparkSession, data_dir: str,
                                 table: str | None = None) -> DataFrame:
    """Write per-key window counts partitioned by UTC day; a rerun replaces only its days.

    Without ``table`` a new one is made under the shared checkpoint folder. Returns the table's contents.
    """
    table = table or new_scratch_path(spark, "event-window-counts")
    counts = event_tumbling_counts(spark, data_dir).select(
        utc_date(F.col("window_start")).alias("day"), "key", "window_start", "n"
    )
    overwrite_partitions(counts, table, ["day"])
    return spark.read.parquet(table).select("day", "key", "window_start", "n")


def delayed_event_sliding_job(spark: SparkSession, data_dir: str, side_outputs: str | None = None) -> DataFrame:
    """Keyed 10 s / 5 s event-time window counts tolerating 5 s of disorder.

    Rejected lines go to the table ``quarantine`` under ``side_outputs``, or a new folder.
    """
    _side_folder(spark, data_dir, side_outputs)
    return lateness.sliding_counts_with_delay(events(spark, data_dir), F.col("chunk"), "key",
                                              10_000, 5_000, 5_000)


def late_rows_per_key_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and UTC hour of event time: events and late events."""
    return labelled(spark, data_dir).groupBy("key", hour_start(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("is_late"), 1)).alias("late")
    )


def late_window_correction(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per key and window: on-time, late and total counts, the corrected window counts.

    The counts are merged into a window table keyed by key and window start, where those of the newest run
    replace older ones. Without ``table`` a new one is made under the shared checkpoint folder. The computed counts are returned.
    """
    table = table or new_scratch_path(spark, "window-counts")
    out = labelled(spark, data_dir).groupBy("key", "window_start").agg(
        F.count(F.when(~F.col("is_late"), 1)).alias("on_time"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
        F.count(F.lit(1)).alias("total"),
    )
    # Both the merge and the caller read the counts.
    out = write_table(out, f"{new_scratch_path(spark, 'corrected-counts')}/counts")
    merge_latest(out, table, ["key", "window_start"], F.current_timestamp())
    return out


def event_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: events, event-time span, largest delay, delays over 5 s and clocks ahead."""
    e = events(spark, data_dir).withColumn("delay_ms", millis_between(F.col("arrived_at"), F.col("ts")))
    return e.groupBy("key").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.count(F.when(F.col("delay_ms") > 5000, 1)).alias("over_5s"),
        F.count(F.when(F.col("delay_ms") < 0, 1)).alias("ahead"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str, min_events: int = 1_000,
                           accuracy: int = 10_000) -> DataFrame:
    """Per key with at least ``min_events`` events: estimated delay median, p95 and p99."""
    e = events(spark, data_dir).withColumn("delay_ms", millis_between(F.col("arrived_at"), F.col("ts")))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    out = e.groupBy("key").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    return out.filter(F.col("events") >= min_events).select(
        "key", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def approx_distinct_keys_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of event time: events and estimated distinct keys (HLL sketches)."""
    return events(spark, data_dir).groupBy(hour_start(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), sketches.distinct_estimate("key").alias("keys_est")
    )


def top_event_keys(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest keys and their share of all valid events."""
    e = events(spark, data_dir)
    counts = e.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    ranked = topk.top_k(counts, [], [F.col("n").desc(), F.col("key").asc()], k, ["key"])
    return ranked.select("rank", "key", "n", (F.col("n") / total).alias("share"))


def event_sessions_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sessions per key with a 5 s gap, over all valid events."""
    return windows.sessions(events(spark, data_dir), ["key"], "ts", 5, tasks=feeds.event_tasks(spark, data_dir))


def event_rate_anomaly(spark: SparkSession, data_dir: str, history_minutes: int = 60,
                       threshold: float = 4.0, min_history_events: int = 30) -> DataFrame:
    """Keys and minutes whose event count departs from the key's own recent rate.

    Per key, each minute's count is compared with the mean and standard
    deviation of the key's previous ``history_minutes`` minutes (empty minutes
    count as zero). Minutes with ``|z| >= threshold`` are flagged, once the
    history holds at least ``min_history_events`` events.
    """
    e = events(spark, data_dir)
    minute = F.floor(F.col("epoch_ms") / 60_000).cast("bigint")
    per_minute = e.groupBy("key", minute.alias("minute_no")).agg(F.count(F.lit(1)).alias("n"))
    hist = Window.partitionBy("key").orderBy("minute_no").rangeBetween(-history_minutes, -1)
    stats = per_minute.select(
        "*", F.sum("n").over(hist).alias("_s"), F.sum(F.col("n") * F.col("n")).over(hist).alias("_s2")
    )
    mean = F.coalesce(F.col("_s"), F.lit(0)) / history_minutes
    var = F.coalesce(F.col("_s2"), F.lit(0)) / history_minutes - mean * mean
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    scored = stats.select(
        "key", F.timestamp_millis(F.col("minute_no") * 60_000).alias("minute"), "n",
        mean.alias("expected"), std.alias("stddev"),
        F.try_divide(F.col("n") - mean, F.greatest(std, F.lit(1.0))).alias("z"),
        F.coalesce(F.col("_s"), F.lit(0)).alias("history_events"),
    )
    return scored.filter(
        (F.col("history_events") >= min_history_events) & (F.abs("z") >= threshold)
    ).drop("history_events")


# Reference SQL (DuckDB). ``ve`` holds the valid events; ``lab`` adds the
# running maximum of earlier event times and the lateness label.
LABELLED_EVENTS_SQL = """,
lab AS (
  SELECT *, epoch_ms - (epoch_ms % 3000 + 3000) % 3000 AS ws_ms,
    greatest(0, coalesce(max(epoch_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS m_ms
  FROM ve),
lab2 AS (
  SELECT *, make_timestamp(ws_ms * 1000) AS window_start, make_timestamp((ws_ms + 3000) * 1000) AS window_end,
    make_timestamp(m_ms * 1000) AS max_ts_before, ws_ms + 3000 - 1 <= m_ms - 10000 AS is_late FROM lab)
"""


def event_sql(select: str) -> str:
    """``select`` over the views ``ve`` (valid events) and ``lab2`` (labelled events)."""
    return f"WITH ve AS ({feeds.VALID_EVENTS_SQL})" + LABELLED_EVENTS_SQL + select


PARSE_TIMED_EVENTS_SQL = event_sql("SELECT msg_offset, key, epoch_ms, ts FROM ve")
WATERMARK_TRACE_SQL = event_sql("""SELECT msg_offset, key, ts,
  make_timestamp(greatest(0, max(epoch_ms) OVER w) * 1000) AS max_ts,
  make_timestamp((greatest(0, max(epoch_ms) OVER w) - 10000) * 1000) AS watermark
  FROM ve WINDOW w AS (ORDER BY msg_offset ROWS UNBOUNDED PRECEDING)""")
SPLIT_LATE_SQL = event_sql("SELECT msg_offset, key, ts, window_start, max_ts_before, is_late FROM lab2")
DROP_LATE_SQL = event_sql("SELECT msg_offset, key, ts, window_start FROM lab2 WHERE NOT is_late")
CLOCK_WATERMARK_SQL = event_sql("""SELECT msg_offset, key, ts, arrived_at, arrived_at - INTERVAL 5 SECOND AS watermark,
  ts <= arrived_at - INTERVAL 5 SECOND AS is_behind FROM ve""")
EVENT_WINDOW_LATE_OUTPUT_SQL = event_sql("""SELECT msg_offset, key, ts, window_start, window_end, max_ts_before
  FROM lab2 WHERE is_late""")
EVENT_TUMBLING_COUNTS_SQL = event_sql("""SELECT key, window_start, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
  FROM lab2 WHERE NOT is_late GROUP BY key, window_start""")
EVENT_WINDOW_LISTING_SQL = event_sql("""SELECT key, window_start, window_end,
  list({'msg_offset': msg_offset, 'ts': ts} ORDER BY msg_offset) AS events, count(*) AS n,
  '[' || string_agg('(' || key || ',' || CAST(epoch_ms AS VARCHAR) || ')|' || strftime(ts, '%H:%M:%S'), ', ' ORDER BY msg_offset) || ']' AS text
  FROM lab2 WHERE NOT is_late GROUP BY key, window_start, window_end""")
EVENT_WINDOW_COUNTS_TO_TABLE_SQL = event_sql("""SELECT CAST(window_start AS DATE) AS day, key, window_start, count(*) AS n
  FROM lab2 WHERE NOT is_late GROUP BY key, window_start""")
LATE_ROWS_PER_KEY_HOUR_SQL = event_sql("""SELECT key, date_trunc('hour', ts) AS hour, count(*) AS events,
  count(*) FILTER (WHERE is_late) AS late FROM lab2 GROUP BY 1, 2""")
LATE_WINDOW_CORRECTION_SQL = event_sql("""SELECT key, window_start, count(*) FILTER (WHERE NOT is_late) AS on_time,
  count(*) FILTER (WHERE is_late) AS late, count(*) AS total FROM lab2 GROUP BY 1, 2""")
DELAYED_EVENT_SLIDING_SQL = event_sql(""", me AS (
  SELECT *, max(epoch_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM ve),
sw AS (SELECT key, m, epoch_ms - (epoch_ms % 5000 + 5000) % 5000 - 5000 * k AS ws FROM me, (VALUES (0), (1)) AS o(k))
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, count(*) AS n
FROM sw WHERE m IS NULL OR ws + 10000 > m - 5000 GROUP BY key, ws""")
EVENT_DELAY_PROFILE_SQL = event_sql(""", d AS (SELECT *, CAST(trunc(epoch_us(arrived_at - ts) / 1000) AS BIGINT) AS delay_ms FROM ve)
SELECT key, count(*) AS events, min(ts) AS min_ts, max(ts) AS max_ts, max(delay_ms) AS max_delay_ms,
  count(*) FILTER (WHERE delay_ms > 5000) AS over_5s, count(*) FILTER (WHERE delay_ms < 0) AS ahead
FROM d GROUP BY key""")
EVENT_SESSIONS_PER_KEY_SQL = event_sql("""SELECT key, min(ts) AS session_start, max(ts) + INTERVAL 5 SECOND AS session_end,
  count(*) AS n FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 5 SECOND THEN 1 ELSE 0 END)
      OVER (PARTITION BY key ORDER BY ts, msg_offset ROWS UNBOUNDED PRECEDING) AS sid
    FROM (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts, msg_offset) AS prev FROM ve))
  GROUP BY key, sid""")
TOP_EVENT_KEYS_SQL = event_sql("""SELECT CAST(rank AS INTEGER) AS rank, key, n, n / sum(n) OVER () AS share FROM (
  SELECT key, n, row_number() OVER (ORDER BY n DESC, key) AS rank FROM (SELECT key, count(*) AS n FROM ve GROUP BY key))
  QUALIFY rank <= 20""")
STREAM_EVENT_SESSIONS_SQL = event_sql(""", ot AS (
  SELECT * FROM (SELECT *, max(epoch_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM ve)
  WHERE m IS NULL OR epoch_ms > m - 10000)
SELECT key, min(ts) AS session_start, max(ts) + INTERVAL 5 SECOND AS session_end, count(*) AS n FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 5 SECOND THEN 1 ELSE 0 END)
    OVER (PARTITION BY key ORDER BY ts, msg_offset ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts, msg_offset) AS prev FROM ot))
GROUP BY key, sid""")
STREAM_DEDUPE_MESSAGES_SQL = """SELECT DISTINCT msg_offset, arrived_at AT TIME ZONE 'UTC' AS arrived_at, line FROM event_feed"""
STREAM_SPLIT_LATE_SQL = event_sql("SELECT msg_offset, key, ts, window_start, is_late FROM lab2")
WATERMARK_DELAY_CHOICE_SQL = event_sql("""SELECT delay_s, count(*) AS needed, (sum(count(*)) OVER (ORDER BY delay_s DESC)) - count(*) AS late,
  ((sum(count(*)) OVER (ORDER BY delay_s DESC)) - count(*)) / sum(count(*)) OVER () AS late_share
  FROM (SELECT greatest(0, CAST(floor((m_ms - ws_ms - 3000 + 1) / 1000.0) AS BIGINT) + 1) AS delay_s FROM lab) GROUP BY delay_s""")
