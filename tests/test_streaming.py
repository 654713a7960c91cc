"""Streams equal batch results for any cut into micro-batches, and across restarts."""

import pytest
from pyspark.sql import functions as F

from eddy.plans import events, feeds, orders, readings, streams
from tests.oracle import duck, rows_of_spark, rows_of_sql


def write_cuts(spark, src_dir, dst_dir, table, column, bounds, parts=None):
    """Write ``table`` into ``dst_dir/table.parquet/`` as one file per range of ``column``.

    Files are written one after another so the stream reads them in this order.
    """
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    edges = [None, *bounds, None]
    pieces = list(zip(edges[:-1], edges[1:]))
    if parts is not None:
        pieces = pieces[parts[0]:parts[1]]
    for lo, hi in pieces:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) >= lo)
        if hi is not None:
            cond = cond & (F.col(column) < hi)
        df.filter(cond).coalesce(1).write.mode("append").parquet(f"{dst_dir}/{table}.parquet")


def offset_bounds(spark, src_dir, table, column, n):
    lo, hi = spark.read.parquet(f"{src_dir}/{table}.parquet").agg(F.min(column), F.max(column)).first()
    step = (hi - lo) / n
    return [lo + step * i for i in range(1, n)]


@pytest.fixture(scope="module")
def cut_dir(spark, sf0001):
    from eddy.session import new_scratch_path

    out = new_scratch_path(spark, "cuts")
    for table, col in [(feeds.KEYED_READINGS, "seq"), (feeds.EVENT_FEED, "msg_offset"),
                       (feeds.WORD_FEED, "msg_offset")]:
        write_cuts(spark, sf0001, out, table, col, offset_bounds(spark, sf0001, table, col, 3))
    times = spark.read.parquet(f"{sf0001}/item_feed.parquet").agg(F.min("logged_at"), F.max("logged_at")).first()
    step = (times[1] - times[0]) / 3
    bounds = [times[0] + step, times[0] + 2 * step]
    for table in (feeds.ITEM_FEED, feeds.DETAIL_FEED):
        write_cuts(spark, sf0001, out, table, "logged_at", bounds)
    return out


def same(a, b):
    return rows_of_spark(a) == rows_of_spark(b)


def test_running_sum_stream(spark, sf0001, cut_dir):
    got = streams.stream_keyed_running_sum(spark, cut_dir, max_files=1)
    assert same(got, readings.keyed_running_sum(spark, sf0001))


def test_average_of_three_stream(spark, sf0001, cut_dir):
    got = streams.stream_keyed_average_of_three(spark, cut_dir, max_files=1)
    assert same(got, readings.keyed_average_of_three_job(spark, sf0001))


def test_order_pairing_stream(spark, sf0001, cut_dir):
    got = streams.stream_order_pairing(spark, cut_dir, max_files=1)
    expected = orders.order_enrichment_job(spark, sf0001).select("item_offset", "detail_offset", "order_id", "result")
    assert same(got, expected)


@pytest.mark.parametrize("cuts", [(3, 1), (1, 3)])
def test_order_pairing_with_uneven_feeds_and_a_restart(spark, sf0001, scratch, cuts):
    parts = {}
    for table, n in zip((feeds.ITEM_FEED, feeds.DETAIL_FEED), cuts):
        parts[table] = offset_bounds(spark, sf0001, table, "msg_offset", n)
        write_cuts(spark, sf0001, f"{scratch}/data", table, "msg_offset", parts[table], parts=(0, max(n - 1, 1)))
    streams.stream_order_pairing(spark, f"{scratch}/data", root=f"{scratch}/job", max_files=1)
    for (table, bounds), n in zip(parts.items(), cuts):
        if n > 1:
            write_cuts(spark, sf0001, f"{scratch}/data", table, "msg_offset", bounds, parts=(n - 1, n))
    got = streams.stream_order_pairing(spark, f"{scratch}/data", root=f"{scratch}/job", max_files=1)
    assert same(got, orders.order_enrichment_job(spark, sf0001).select(got.columns))


def test_order_join_stream(spark, sf0001, cut_dir):
    got = streams.stream_order_join(spark, cut_dir, max_files=1)
    assert same(got, orders.enrich_orders(spark, sf0001))


def test_order_upsert_stream(spark, sf0001, cut_dir):
    got = streams.stream_order_result_upsert(spark, cut_dir, max_files=1)
    assert same(got, orders.order_result_upsert(spark, sf0001))


def test_split_late_stream(spark, sf0001, cut_dir):
    got = streams.stream_split_late(spark, cut_dir, max_files=1)
    assert same(got, events.split_late(spark, sf0001).drop("max_ts_before"))


def test_watermark_trace_stream(spark, sf0001, cut_dir):
    got = streams.stream_watermark_trace(spark, cut_dir, max_files=1)
    assert same(got, events.watermark_trace(spark, sf0001))


def test_event_sessions_stream(spark, sf0001, cut_dir):
    got = streams.stream_event_sessions(spark, cut_dir, max_files=1)
    assert rows_of_spark(got) == rows_of_sql(duck(sf0001), events.STREAM_EVENT_SESSIONS_SQL)


def test_readings_window_stats_stream(spark, sf0001, cut_dir):
    got = streams.stream_readings_window_stats(spark, cut_dir, max_files=1)
    assert same(got, readings.readings_window_stats(spark, sf0001))


def test_dedupe_across_batches(spark, sf0001, cut_dir):
    got = streams.stream_dedupe_messages(spark, cut_dir, max_files=1)
    assert same(got, feeds.event_messages(spark, sf0001))


def test_concat_of_three_stream(spark, sf0001, cut_dir):
    got = streams.stream_keyed_concat_of_three(spark, cut_dir, max_files=1)
    assert same(got, readings.keyed_concat_of_three_job(spark, sf0001))


def test_event_window_listing_stream(spark, sf0001, cut_dir):
    got = streams.stream_event_window_listing(spark, cut_dir, max_files=1)
    assert same(got, events.event_window_listing_job(spark, sf0001))


def test_readings_in_files_of_falling_time_all_count(spark, scratch):
    for k in range(3):
        rows = spark.range(4).selectExpr("id as seq", "1L as key", "1 as value", f"timestamp_seconds({1000 * (3 - k)} + id) as arrived_at")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/keyed_readings.parquet")
    got = streams.stream_readings_window_stats(spark, scratch, max_files=1)
    assert sum(r["rows"] for r in got.collect()) == 12
