"""Tumbling, sliding and session windows."""

import datetime as dt
import random

from eddy.plans import feeds
from eddy.operators import lateness, scans
from eddy.sources.tables import read_table

T0 = dt.datetime(2016, 4, 27, 11, 34, 0)


def test_delayed_event_fixture(spark):
    # Times 3, 6 and 3 s after a multiple of 10 s, arriving in that order.
    base = 1461756840000
    rows = [(0, "k", base + 3000), (1, "k", base + 6000), (2, "k", base + 3000)]
    df = spark.createDataFrame(rows, "msg_offset long, key string, epoch_ms long")
    out = lateness.sliding_counts_with_delay(df, scans.offset_chunk("msg_offset"), "key")
    got = sorted((int(r.window_start.timestamp() * 1000) - base, r.n) for r in out.collect())
    assert got == [(-5000, 2), (0, 3), (5000, 1)]


def brute_sessions(times, gap):
    out = []
    for t in sorted(times):
        if out and t - out[-1][1] <= gap:
            out[-1] = (out[-1][0], t, out[-1][2] + 1)
        else:
            out.append((t, t, 1))
    return [(s, last + gap, n) for s, last, n in out]


def test_row_numbers_are_dealt_to_the_given_tasks(spark):
    df, chunk = spark.range(0, 3000, 1, 3).selectExpr("id % 5 as key", "id"), scans.offset_chunk("id", 100)
    plain, dealt = (scans.row_numbers(df, ["key"], ["id"], chunk, tasks=tasks) for tasks in (None, 13))
    assert dealt.rdd.getNumPartitions() == 13
    assert sorted(dealt.collect()) == sorted(plain.collect())


def test_event_tasks_grow_with_the_feed(spark, sf0001):
    rows = read_table(spark, sf0001, feeds.EVENT_FEED).count()
    assert feeds.event_tasks(spark, sf0001, 10) == -(-rows // 10) > feeds.event_tasks(spark, sf0001)
