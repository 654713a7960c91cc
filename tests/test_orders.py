"""Order pairing and joining against the slot rules and small hand-made cases."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eddy.operators import joins

ITEM_SCHEMA = "msg_offset long, logged_at timestamp, order_id string, product_name string, price double"
DETAIL_SCHEMA = "msg_offset long, logged_at timestamp, order_id string, create_time string, address string"
T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def slot_pairs(arrivals):
    """Reference model: one slot per side, applied row by row."""
    item = detail = None
    out = []
    for side, ident in arrivals:
        if side == "L":
            if detail is not None:
                out.append((ident, detail))
                detail = None
            else:
                item = ident
        elif item is not None:
            out.append((item, ident))
        else:
            detail = ident
    return out


def frames(spark, sequences, spacing_s=1.0):
    items, details = [], []
    off = 0
    for key, seq in sequences.items():
        for pos, (side, t) in enumerate(seq):
            off += 1
            at = T0 + dt.timedelta(seconds=t * spacing_s)
            if side == "L":
                items.append((off, at, key, f"p{off}", float(off)))
            else:
                details.append((off, at, key, f"c{off}", f"a{off}"))
    return spark.createDataFrame(items, ITEM_SCHEMA), spark.createDataFrame(details, DETAIL_SCHEMA)


@pytest.mark.parametrize("arrivals,expected", [
    ("L", []), ("LR", [(1, 2)]), ("RL", [(2, 1)]), ("LRR", [(1, 2), (1, 3)]), ("RLR", [(2, 1)]),
    ("RRL", [(3, 2)]), ("LLR", [(2, 3)]), ("LRL", [(1, 2)]), ("RLLR", [(2, 1), (3, 4)]),
])
def test_repeated_key_cases(spark, arrivals, expected):
    seq = {"k": [(side, i) for i, side in enumerate(arrivals)]}
    items, details = frames(spark, seq)
    got = sorted((r.item_offset, r.detail_offset) for r in joins.pair_orders(items, details).collect())
    assert got == sorted(expected)
    assert slot_pairs([(s, i + 1) for i, s in enumerate(arrivals)]) == expected


def test_pairing_matches_slot_model_across_chunks(spark):
    rng = random.Random(7)
    sequences = {}
    for k in range(300):
        n = rng.randint(1, 14)
        times = sorted(rng.choice([0, 0, 1, 3, 7, 20, 45, 90, 200]) + i * rng.randint(0, 40) for i in range(n))
        sequences[f"o{k}"] = [(rng.choice("LR"), t) for t in times]
    items, details = frames(spark, sequences)
    # Tiny chunks force pairs and holds to be carried across chunk boundaries.
    got = sorted((r.order_id, r.item_offset, r.detail_offset)
                 for r in joins.pair_orders(items, details, chunk_micros=30_000_000).collect())
    rows = [r for r in items.select("order_id", F.lit("L").alias("s"), "msg_offset", "logged_at").collect()]
    rows += [r for r in details.select("order_id", F.lit("R").alias("s"), "msg_offset", "logged_at").collect()]
    expected = []
    for key in sequences:
        mine = sorted((r.logged_at, 0 if r.s == "L" else 1, r.msg_offset, r.s) for r in rows if r.order_id == key)
        expected += [(key, i, d) for i, d in slot_pairs([(s, off) for _, _, off, s in mine])]
    assert got == sorted(expected)


def test_fixture_orders_render(spark):
    items = spark.createDataFrame([
        (1, T0, "111", "牙刷", 120.0), (2, T0, "333", "抱抱熊", 90.5), (3, T0, "999", "x", 1.0e7)],
        ITEM_SCHEMA)
    details = spark.createDataFrame([
        (1, T0, "111", "2021-01-01 11:21:15", "武汉"), (2, T0, "333", "2021-01-01 11:44:51", "合肥"),
        (3, T0, "999", "t", "a")], DETAIL_SCHEMA)
    got = sorted(r.result for r in joins.with_result_text(joins.pair_orders(items, details)).collect())
    assert got == ["(111,牙刷,120.0,2021-01-01 11:21:15,武汉)", "(333,抱抱熊,90.5,2021-01-01 11:44:51,合肥)",
                   "(999,x,1.0E7,t,a)"]


def test_enrich_orders_all_pairs(spark):
    items, details = frames(spark, {"k": [("L", 0), ("L", 1), ("R", 2), ("R", 3)], "j": [("L", 0)]})
    assert joins.enrich_orders(items, details).count() == 4


def test_latest_pair_per_order(spark):
    pairs = spark.createDataFrame([
        ("k", "r1", 1, 2, T0, T0 + dt.timedelta(seconds=5)),
        ("k", "r2", 3, 2, T0 + dt.timedelta(seconds=5), T0),
        ("j", "r3", 5, 6, T0, T0)],
        "order_id string, result string, item_offset long, detail_offset long, "
        "item_logged_at timestamp, detail_logged_at timestamp")
    got = sorted(tuple(r) for r in joins.latest_pair_per_order(pairs).collect())
    assert got == [("j", "r3", 5, 6), ("k", "r2", 3, 2)]


def test_hot_order_id_spread_over_chunks(spark):
    # One order id carries a third of all rows, spread over many hours.
    rng = random.Random(21)
    sequences = {"hot": [(rng.choice("LLR"), i * 7) for i in range(900)]}
    for k in range(600):
        sequences[f"c{k}"] = [(rng.choice("LR"), t) for t in sorted(rng.randint(0, 3000) for _ in range(3))]
    items, details = frames(spark, sequences, spacing_s=60.0)
    pairs = joins.pair_orders(items, details, chunk_micros=3_600_000_000)
    got = sorted((r.order_id, r.item_offset, r.detail_offset) for r in pairs.collect())
    rows = items.select("order_id", F.lit("L").alias("s"), "msg_offset", "logged_at").collect()
    rows += details.select("order_id", F.lit("R").alias("s"), "msg_offset", "logged_at").collect()
    expected = []
    for key in sequences:
        mine = sorted((r.logged_at, 0 if r.s == "L" else 1, r.msg_offset, r.s) for r in rows if r.order_id == key)
        expected += [(key, i, d) for i, d in slot_pairs([(s, off) for _, _, off, s in mine])]
    assert got == sorted(expected)
    hot_chunks = items.filter("order_id = 'hot'").select(
        F.floor(F.unix_micros("logged_at") / 3_600_000_000)).distinct().count()
    assert hot_chunks > 50
