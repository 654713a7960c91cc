"""Splitting and parsing of feed lines, including odd lines."""

import pytest
from pyspark.sql import functions as F

from eddy.functions.text import split_fields, split_lines
from eddy.operators import records


@pytest.mark.parametrize("line,tokens", [
    ("a,b", ["a", "b"]),
    ("a,,b", ["a", "", "b"]),
    (",a", ["", "a"]),
    ("a,,", ["a"]),
    (",,", []),
    ("", [""]),
    ("a,b,\r", ["a", "b", "\r"]),
    (" a , B ", [" a ", " B "]),
])
def test_split_like_java(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert got == tokens


def test_split_null_and_lines(spark):
    row = spark.createDataFrame([(None, "a\nb\n\n")], "x string, m string").select(
        split_fields(F.col("x")), split_lines(F.col("m"))).first()
    assert row[0] is None
    assert row[1] == ["a", "b"]


def _messages(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "msg_offset long, line string")


def test_parse_items_odd_lines(spark):
    lines = ["1,x", "1,x,abc", "1,,2", "1,x,2,extra", "111,牙刷,120.0", "333,抱抱熊,90.50",
             "2,y, 6.15", "3,z,8.00\r", "4,w,N/A", None, "5,v,1e3", "6,u,+.5", "7,t,1.", "8,s,0x10"]
    parsed = records.parse_items(_messages(spark, lines)).orderBy("msg_offset").collect()
    got = {r.msg_offset: (r.order_id, r.product_name, r.price) for r in parsed if r.reason is None}
    assert got == {
        2: ("1", "", 2.0), 3: ("1", "x", 2.0), 4: ("111", "牙刷", 120.0), 5: ("333", "抱抱熊", 90.5),
        6: ("2", "y", 6.15), 7: ("3", "z", 8.0), 10: ("5", "v", 1000.0), 11: ("6", "u", 0.5),
        12: ("7", "t", 1.0),
    }
    rejected = {r.msg_offset for r in parsed if r.reason is not None}
    assert rejected == {0, 1, 8, 9, 13}


def test_parse_details_keeps_text(spark):
    lines = ["1,2021-01-01 11:21:15,武汉", "2,,Anan", "3,2026-05-04T02:01:58Z,X,floor 3",
             "4,2026-05-04 05:06:44", "5,t,addr \r", None, ",,,"]
    parsed = records.parse_details(_messages(spark, lines)).orderBy("msg_offset").collect()
    valid = {r.msg_offset: (r.order_id, r.create_time, r.address) for r in parsed if r.reason is None}
    assert valid == {0: ("1", "2021-01-01 11:21:15", "武汉"), 1: ("2", "", "Anan"),
                     2: ("3", "2026-05-04T02:01:58Z", "X"), 4: ("5", "t", "addr \r")}


def test_parse_timed_events_plain_integers(spark):
    lines = ["k,1461756862000", "k, 1461756862000", "k,1461756862000\r", "k|1461756862000", "k",
             "k,1777858463.184e3", ",5", "K,-7,extra", "k,+5", "k,99999999999999999999", None, "k,1777854550",
             "k,9223372036854775807", "k,-62135596800000", "k,-62135596800001",
             "k,253402300799999", "k,253402300800000"]
    parsed = records.parse_timed_events(_messages(spark, lines)).orderBy("msg_offset").selectExpr(
        "msg_offset", "key", "epoch_ms", "reason", "if(msg_offset = 0, ts, null) ts").collect()
    valid = {r.msg_offset: (r.key, r.epoch_ms) for r in parsed if r.reason is None}
    assert valid == {0: ("k", 1461756862000), 6: ("", 5), 7: ("K", -7), 11: ("k", 1777854550),
                     13: ("k", -62135596800000), 15: ("k", 253402300799999)}
    assert [r.reason for r in parsed if r.msg_offset in (12, 14, 16)] == ["time out of range"] * 3
    assert parsed[0].ts.isoformat() == "2016-04-27T11:34:22"


def test_distinct_messages_keeps_one_copy(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, None), (3, "b")]
    df = spark.createDataFrame(rows, "msg_offset long, line string")
    assert sorted(records.distinct_messages(df).collect(), key=str) == sorted({(1, "a"), (2, None), (3, "b")}, key=str)


def test_message_lines_positions(spark):
    df = spark.createDataFrame([(1, "a,b\nc,d\n"), (2, None), (3, "")], "msg_offset long, line string")
    got = sorted(tuple(r) for r in records.message_lines(df).collect())
    assert got == [(1, 0, "a,b"), (1, 1, "c,d"), (2, 0, None), (3, 0, "")]


def test_tokenize_positions(spark):
    df = spark.createDataFrame([(1, "a,,b"), (2, ",,"), (3, "")], "msg_offset long, line string")
    got = sorted(tuple(r) for r in records.tokenize(df).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (3, 0, "")]


def test_with_event_time_casts(spark):
    from eddy.operators.lateness import with_event_time

    df = spark.createDataFrame([("2016-04-27 11:34:22",)], "ts string")
    out = with_event_time(df, "ts", "10 seconds")
    assert dict(out.dtypes)["ts"] == "timestamp"


def test_equal_offsets_of_two_partitions_are_two_messages(spark):
    rows = [(0, 5, "a"), (1, 5, "b"), (1, 5, "b")]
    messages = spark.createDataFrame(rows, "partition int, msg_offset long, line string")
    assert sorted(r.line for r in records.distinct_messages(messages).collect()) == ["a", "b"]


def test_whole_decimals_are_read_exactly(spark):
    from decimal import Decimal

    from eddy.functions.parsing import whole_decimal

    good = ["5000", "+5.000e3", "-12.50E2", "0", "-0.0e99999999999999999999", "00012.", ".5e1", "253402300799999", "1e15", "123456789012345678"]
    bad = [None, "", ".", "e5", "0.5", "1e-1", "5 000", "1e99999999999999999999", "1.2.3", "0x5", "1234567890123456789", "5\n", "\u0665"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in good + bad], "t string").coalesce(1).select(whole_decimal(F.col("t"))).collect()]
    assert got == [int(Decimal(t)) if "e9" not in t else 0 for t in good] + [None] * len(bad)


def test_rejected_events_are_replayed_once(spark, scratch):
    from eddy.plans import events

    # Made-up lines: some that the event parser takes, others that it rejects.
    lines = ["k,5000", "k, 5000", "k|5.000e3|x", "|7", "k,0.5", "k", None, ",,", "k,999999999999999", "K ,12 ", "K ,12 "]
    rows = [(min(i, 9), line) for i, line in enumerate(lines)]
    data = spark.createDataFrame(rows, "msg_offset long, line string").withColumn("arrived_at", F.current_timestamp())
    data.write.parquet(f"{scratch}/data/event_feed.parquet")
    for _ in range(2):
        got = {r.msg_offset: (r.recovered, r.key, r.epoch_ms) for r in events.rejected_event_replay_job(spark, f"{scratch}/data", f"{scratch}/side").collect()}
        assert spark.read.parquet(f"{scratch}/side/replay").count() == 4
    lost = (False, None, None)
    assert got == {1: (True, "k", 5000), 2: (True, "k", 5000), 3: (True, "", 7), 9: (True, "K ", 12), 4: lost, 5: lost, 6: lost, 7: lost, 8: lost}


def test_event_lines_are_split_and_matched_once(spark, capsys):
    lines = spark.createDataFrame([(0, "a,5"), (1, "a,x"), (2, None)], "msg_offset long, line string")
    events = records.valid(records.parse_timed_events(lines))
    events.explain()
    plan = capsys.readouterr().out
    assert (plan.count("split("), plan.count("RLIKE")) == (1, 1)
    assert [(r.key, r.epoch_ms) for r in events.collect()] == [("a", 5)]
