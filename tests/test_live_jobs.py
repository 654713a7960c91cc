"""Live jobs: any cut, restarts, uneven feeds, repeated micro-batches, state that stays small, and how they run."""

import pytest
from pyspark.sql import functions as F

from eddy.plans import events, feeds, orders, readings, reports, streams
from eddy.session import list_names
from eddy.streaming import keyed
from eddy.streaming.orders import merge_results
from eddy.streaming.runner import LiveRun
from eddy.streaming.state import KeyedTable
from tests.oracle import duck, rows_of_spark, rows_of_sql
from tests.test_streaming import offset_bounds, same, write_cuts


def bounds_of(spark, src, table, column, n):
    if column != "logged_at":
        return offset_bounds(spark, src, table, column, n)
    first, last = spark.read.parquet(f"{src}/{table}.parquet").agg(F.min(column), F.max(column)).first()
    return [first + (last - first) / n * i for i in range(1, n)]


@pytest.mark.parametrize("cuts", [(3, 1), (1, 3)])
def test_overdue_orders_with_uneven_feeds_and_a_restart(spark, sf0001, scratch, cuts):
    tables = dict(zip((feeds.ITEM_FEED, feeds.DETAIL_FEED), cuts, strict=True))
    bounds = {table: bounds_of(spark, sf0001, table, "logged_at", n) for table, n in tables.items()}
    for last in (False, True):
        for table, n in tables.items():
            if not last or n > 1:
                write_cuts(spark, sf0001, f"{scratch}/data", table, "logged_at", bounds[table], parts=(n - 1, n) if last else (0, max(n - 1, 1)))
        got = streams.stream_overdue_orders(spark, f"{scratch}/data", root=f"{scratch}/job", max_files=1)
    assert rows_of_spark(got) == rows_of_sql(duck(sf0001), orders.STREAM_OVERDUE_ORDERS_SQL)
    # What lies between the batches is only what can still become overdue.
    reported = spark.read.parquet(f"{scratch}/job/out").select("order_id")
    assert reported.count() == reported.distinct().count()


def test_rejected_order_lines_are_kept(spark, sf0001, scratch):
    streams.stream_order_join(spark, sf0001, root=scratch)
    kept = spark.read.parquet(f"{scratch}/quarantine").select("feed", "msg_offset", "line")
    assert same(kept, reports.bad_line_quarantine(spark, sf0001).filter("feed != 'event'").select(kept.columns))


def test_delayed_sliding_windows_lose_no_event_on_time(spark, sf0001, scratch):
    bounds = offset_bounds(spark, sf0001, feeds.EVENT_FEED, "msg_offset", 3)
    for parts in ((0, 2), (2, 3)):
        write_cuts(spark, sf0001, f"{scratch}/data", feeds.EVENT_FEED, "msg_offset", bounds, parts=parts)
        got = streams.stream_delayed_event_sliding(spark, f"{scratch}/data", root=f"{scratch}/job", max_files=1)
    got = {(r.key, r.window_start): r.n for r in got.collect()}
    on_time = {(r.key, r.window_start): r.n for r in events.delayed_event_sliding_job(spark, sf0001).collect()}
    valid = feeds.valid_events(spark, sf0001)
    every = {(r.key, r.w): r.n for r in valid.groupBy("key", F.window("ts", "10 seconds", "5 seconds")["start"].alias("w")).agg(F.count("*").alias("n")).collect()}
    assert on_time.keys() <= got.keys() <= every.keys()
    assert all(on_time.get(w, 0) <= n <= every[w] for w, n in got.items())


def test_delayed_sliding_windows_keep_only_open_counts(spark, scratch):
    lines = [(0, "a,-100000"), (1, "a,-99999"), (2, "b,2000"), (3, "a,60000"), (3, "a,60000"), (4, "bad")]
    at = F.lit("2026-05-04 00:00:00").cast("timestamp").alias("arrived_at")
    spark.createDataFrame(lines, "msg_offset long, line string").select("msg_offset", at, "line").coalesce(1).write.parquet(f"{scratch}/data/event_feed.parquet")
    got = streams.stream_delayed_event_sliding(spark, f"{scratch}/data", root=f"{scratch}/job")
    found = {(r.key, r.s): r.n for r in got.select("key", F.unix_seconds("window_start").alias("s"), "n").collect()}
    assert found == {("a", -105): 2, ("a", -100): 2, ("b", -5): 1, ("b", 0): 1, ("a", 55): 1, ("a", 60): 1}
    # Spark's own state holds the seen offsets; windows that are still open are all that is carried besides.
    assert list_names(spark, f"{scratch}/job/checkpoint/state") == ["0"]
    assert sorted(spark.read.parquet(f"{scratch}/job/open/batch_id=0").select("start_ms").toPandas()["start_ms"]) == [55_000, 60_000]


def test_a_repeated_batch_changes_nothing(spark, scratch):
    pairs = [(f"o{i}", i, i, "2026-05-04 00:00:00", "2026-05-04 00:00:01") for i in range(9)]
    schema = "order_id string, item_offset long, detail_offset long, item_logged_at string, detail_logged_at string"

    def frame(rows):
        times = {c: F.col(c).cast("timestamp") for c in ("item_logged_at", "detail_logged_at")}
        return spark.createDataFrame(rows, schema).withColumns(times | {"product_name": F.lit("p"), "price": F.lit(1.0),
                                                                        "create_time": F.lit("t"), "address": F.lit("a")})

    def table(batch_id):
        return KeyedTable(scratch, "results", "order_id", "order_id string, item_offset long").after(spark, batch_id)

    merge = merge_results(scratch)
    merge(frame(pairs), 0)
    newer = frame([("o1", 50, 50, "2026-05-04 01:00:00", "2026-05-04 00:00:01"), ("o2", 51, 51, "2026-05-03 00:00:00", "2026-05-03 00:00:00")])
    merge(newer, 1)
    first = rows_of_spark(table(1))
    merge_results(scratch)(newer, 1)
    assert rows_of_spark(table(1)) == first
    assert {r.order_id: r.item_offset for r in table(1).collect()} == {f"o{i}": 50 if i == 1 else i for i in range(9)}


def test_only_touched_buckets_are_rewritten_and_old_ones_go(spark, scratch):
    table = KeyedTable(scratch, "t", "k", "k long, v long")
    for batch_id in range(6):
        rows = spark.range(40 if batch_id == 0 else 1).selectExpr("id as k", f"{batch_id}L as v")
        old = table.open(batch_id, rows)
        table.write(batch_id, old.join(rows, "k", "left_anti").unionByName(rows))
        if batch_id:
            assert spark.read.parquet(f"{scratch}/t/rows/batch_id={batch_id}").select("_bucket").distinct().count() == 1
    assert {r.k: r.v for r in table.after(spark, 5).collect()} == {k: 5 if k == 0 else 0 for k in range(40)}
    assert sorted(list_names(spark, f"{scratch}/t/rows")) == ["batch_id=0", "batch_id=4", "batch_id=5"]
    assert sorted(list_names(spark, f"{scratch}/t/index")) == ["batch_id=4", "batch_id=5"]


def test_a_busy_key_is_spread_over_tasks(spark, scratch):
    rows = spark.range(300_000).selectExpr("id as seq", "if(id % 3 = 0, id, 7L) as key", "1 as value")
    seen = []
    # Partitions as small as these would be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keyed.running_sum_batches(scratch, lambda df, _: seen.append(df.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("key") == 7).alias("n")).collect()),
                              "key", "value", "seq")(rows, 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    busy = [r.n for r in seen[0] if r.n]
    assert len(busy) > 1 and max(busy) < 0.8 * sum(busy)


def test_an_error_in_a_batch_reaches_the_caller(spark, sf0001):
    run = LiveRun(spark, sf0001, "failing")

    def fail(batch, batch_id):
        raise ValueError("made to fail")

    with pytest.raises(Exception, match="made to fail"):
        run.batches(run.feed(feeds.WORD_FEED), fail)
