"""Text, sequence and Kafka readers; partitioned and keyed-merge tables."""

import os

from pyspark.sql import functions as F

from eddy.sinks.tables import merge_latest, overwrite_partitions, read_latest
from eddy.sources import counter_sequence, kafka_options, read_lines


def test_read_lines_numbers_and_endings(spark, scratch):
    local = scratch.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    text = "first\r\nsecond\rthird\n\nfifth\n" + "".join(f"line {i}\n" for i in range(5000))
    with open(os.path.join(local, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, local).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = ["first", "second", "third", "", "fifth"] + [f"line {i}" for i in range(5000)]
    assert [r.line for r in rows] == expected
    assert [r.line_no for r in rows] == list(range(1, len(expected) + 1))


def test_counter_sequence_replicas(spark):
    rows = counter_sequence(spark, 3, start=10, replicas=2).collect()
    assert sorted(r.value for r in rows) == [10, 10, 11, 11, 12, 12]
    evens = [r.value for r in counter_sequence(spark, 3).filter(F.col("value") % 2 == 0).collect()]
    assert sorted(evens) == [10, 12]


def test_kafka_options_from_earliest():
    opts = kafka_options("broker:9092", "orders", "group-a")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "orders",
                    "startingOffsets": "earliest", "groupIdPrefix": "group-a"}


def test_overwrite_partitions_keeps_other_days(spark, scratch):
    first = spark.createDataFrame([("d1", "k", 1), ("d2", "k", 2)], "day string, key string, n int")
    overwrite_partitions(first, scratch, ["day"])
    again = spark.createDataFrame([("d2", "k", 5)], "day string, key string, n int")
    overwrite_partitions(again, scratch, ["day"])
    got = sorted(tuple(r) for r in spark.read.parquet(scratch).select("day", "key", "n").collect())
    assert got == [("d1", "k", 1), ("d2", "k", 5)]


def test_merge_latest_is_repeat_safe(spark, scratch):
    rows = spark.createDataFrame([("a", "r1", 1), ("a", "r2", 2), ("b", "r3", 1)], "k string, v string, t int")
    merge_latest(rows, scratch, ["k"], F.col("t"), version=0)
    merge_latest(rows, scratch, ["k"], F.col("t"), version=0)
    older = spark.createDataFrame([("a", "r0", 0)], "k string, v string, t int")
    merge_latest(older, scratch, ["k"], F.col("t"), version=1)
    merge_latest(older, scratch, ["k"], F.col("t"), version=1)
    got = sorted((r.k, r.v) for r in read_latest(spark, scratch).collect())
    assert got == [("a", "r2"), ("b", "r3")]


def test_side_outputs_of_event_jobs(spark, sf0001, scratch):
    from eddy.plans import events, feeds

    late = events.event_window_late_output_job(spark, sf0001, side_outputs=scratch)
    written = spark.read.parquet(f"{scratch}/late")
    assert written.count() == late.count()
    assert {r.label for r in written.select("label").distinct().collect()} <= {"late"}
    windows = spark.read.parquet(f"{scratch}/windows")
    assert windows.agg(F.sum("n")).first()[0] + late.count() == events.events(spark, sf0001).count()
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.count() == feeds.parsed_events(spark, sf0001).filter("reason is not null").count() > 0
    assert spark.read.parquet(f"{scratch}/watermarks").count() == events.events(spark, sf0001).count()


def test_split_late_writes_two_tables(spark, sf0001, scratch):
    from eddy.plans import events

    lab = events.split_late(spark, sf0001, side_outputs=scratch)
    on_time = spark.read.parquet(f"{scratch}/on_time").count()
    late = spark.read.parquet(f"{scratch}/late").count()
    assert on_time + late == lab.count() and late == lab.filter("is_late").count()


def test_order_upsert_is_repeat_safe(spark, sf0001, scratch):
    from eddy.plans import orders

    first = sorted(tuple(r) for r in orders.order_result_upsert(spark, sf0001, table=scratch).collect())
    again = sorted(tuple(r) for r in orders.order_result_upsert(spark, sf0001, table=scratch).collect())
    assert first == again and len(first) > 0


def test_cli_prints_a_job(spark, sf0001, capsys):
    from eddy.__main__ import main

    main(["counter_sequence_check", sf0001, "--rows", "3"])
    assert "source_id" in capsys.readouterr().out


def test_cli_runs_a_live_job_until_its_time_is_up(sf0001, scratch, capsys):
    from eddy.__main__ import main

    main(["stream_word_count_slides", sf0001, "--root", scratch, "--interval", "1 second", "--seconds", "6", "--store", "rocksdb"])
    printed = capsys.readouterr().out.splitlines()
    assert printed[0].split("\t") == ["word", "rn", "total"] and len(printed) > 2000


def test_side_outputs_go_to_a_new_folder_by_default(spark, sf0001):
    from eddy.plans import events
    from eddy.session import checkpoint_root, list_names

    base = f"{checkpoint_root(spark)}/eddy"
    before = set(list_names(spark, base))
    events.parse_timed_events(spark, sf0001)
    folder, = set(list_names(spark, base)) - before
    assert spark.read.parquet(f"{base}/{folder}/quarantine").count() > 0


def test_console_stream_prints_every_row(spark, sf0001, capsys):
    from eddy.sinks import console_stream
    from eddy.sources import read_table_stream

    query = console_stream(read_table_stream(spark, sf0001, "counter_feed").select("seq"))
    query.processAllAvailable()
    query.stop()
    assert len(capsys.readouterr().out.splitlines()) == 1 + spark.read.parquet(f"{sf0001}/counter_feed.parquet").count()
