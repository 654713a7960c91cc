"""Watermarks and late rows on the timed-event fixture."""

import datetime as dt

from pyspark.sql import functions as F

from eddy.operators import lateness, scans

BASE = 1461756840000
# Ten events of one key, seconds after BASE, in arrival order (one is out of order).
TIMES = [22, 26, 32, 33, 34, 36, 37, 39, 31, 43]
# Appended cases: (key, seconds); the comments give the expected outcome.
EXTRA = [("k", 31), ("other", 25), ("k", 44), ("k", 33), ("k", 45.999), ("k", 35)]


def events(spark, rows):
    data = [(i, key, int(round(BASE + s * 1000))) for i, (key, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "msg_offset long, key string, epoch_ms long")
    return df.withColumn("ts", F.timestamp_millis("epoch_ms"))


def test_watermark_trace(spark):
    df = events(spark, [("k", t) for t in TIMES])
    out = lateness.watermark_trace(df, scans.offset_chunk("msg_offset", 3)).orderBy("msg_offset").collect()
    marks = [int((r.watermark - dt.datetime(2016, 4, 27, 11, 34)).total_seconds()) for r in out]
    assert marks == [12, 16, 22, 23, 24, 26, 27, 29, 29, 33]


def test_no_late_rows_in_the_shipped_events(spark):
    df = events(spark, [("k", t) for t in TIMES])
    lab = lateness.label_late(df, scans.offset_chunk("msg_offset", 4))
    assert lab.filter("is_late").count() == 0
    windows = lab.groupBy("window_start").count().count()
    assert windows == 7


def test_late_cases(spark):
    df = events(spark, [("k", t) for t in TIMES] + EXTRA)
    lab = lateness.label_late(df, scans.offset_chunk("msg_offset", 4)).orderBy("msg_offset").collect()
    assert [r.is_late for r in lab[10:]] == [True, True, False, False, False, True]


def test_sparse_offsets_and_epoch_floor(spark):
    rows = [(5, "k", -5000), (1_000_000, "k", 1000), (3_000_000, "k", 20000), (3_000_001, "k", 1000)]
    df = spark.createDataFrame(rows, "msg_offset long, key string, epoch_ms long").withColumn(
        "ts", F.timestamp_millis("epoch_ms"))
    lab = lateness.label_late(df, scans.offset_chunk("msg_offset", 1000)).orderBy("msg_offset").collect()
    assert [r.max_ts_before.timestamp() for r in lab] == [0.0, 0.0, 1.0, 20.0]
    assert [r.is_late for r in lab] == [False, False, False, True]


def test_sliding_windows_start_at_multiples_of_the_slide(spark):
    times = [0, 2999, 3000, 6999, 7000, 9500]
    df = spark.createDataFrame([(i, "k", t) for i, t in enumerate(times)], "msg_offset long, key string, epoch_ms long")
    for size, slide in [(7000, 3000), (6000, 3000), (2000, 3000)]:
        out = lateness.sliding_counts_with_delay(df, scans.offset_chunk("msg_offset"), size_ms=size, slide_ms=slide, delay_ms=60_000)
        got = {r.start: r.n for r in out.select(F.unix_millis("window_start").alias("start"), "n").collect()}
        counts = {s: sum(s <= t < s + size for t in times) for s in range(-9000, 12000, slide)}
        assert got == {s: n for s, n in counts.items() if n}
