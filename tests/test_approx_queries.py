"""Estimating jobs against exact answers, within the bounds they promise."""

import math

import pytest
from pyspark.sql import functions as F

from eddy.plans import events, feeds, orders, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _rank_ok(values, q, got, tolerance):
    """``got`` is a value whose rank range lies within ``tolerance`` positions of q's exact rank."""
    values = sorted(values)
    exact_rank = q * (len(values) - 1)
    lo = values.index(got)
    hi = len(values) - 1 - values[::-1].index(got)
    return lo - tolerance <= exact_rank <= hi + tolerance


def test_price_quantiles(spark, data_dir):
    pairs = orders.order_pairs(spark, data_dir).select("address", "price").collect()
    by_address = {}
    for r in pairs:
        by_address.setdefault(r.address, []).append(r.price)
    rows = orders.approx_price_quantiles_by_address(spark, data_dir).collect()
    assert {r.address for r in rows} == set(by_address)
    for r in rows:
        values = by_address[r.address]
        assert r.pairs == len(values)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, q, got, max(1, 0.01 * len(values)))


def test_quarantine_complements_valid(spark, data_dir):
    bad = reports.bad_line_quarantine(spark, data_dir)
    for feed, valid, messages in (
        ("item", feeds.valid_items, feeds.item_messages),
        ("detail", feeds.valid_details, feeds.detail_messages),
        ("event", feeds.valid_events, feeds.event_messages),
    ):
        rejected = bad.filter(F.col("feed") == feed)
        assert rejected.count() + valid(spark, data_dir).count() == messages(spark, data_dir).count()
        assert rejected.select("msg_offset").distinct().count() == rejected.count()


def test_rate_anomaly_scores(spark, data_dir):
    flagged = events.event_rate_anomaly(spark, data_dir).collect()
    per_minute = {}
    for r in events.events(spark, data_dir).select("key", "epoch_ms").collect():
        minute = r.epoch_ms // 60_000
        per_minute[(r.key, minute)] = per_minute.get((r.key, minute), 0) + 1
    for r in flagged:
        minute = int(r.minute.timestamp()) // 60
        history = [per_minute.get((r.key, m), 0) for m in range(minute - 60, minute)]
        mean = sum(history) / 60
        std = math.sqrt(max(sum(h * h for h in history) / 60 - mean * mean, 0))
        assert r.n == per_minute[(r.key, minute)]
        assert math.isclose(r.expected, mean) and math.isclose(r.z, (r.n - mean) / max(std, 1.0))
        assert abs(r.z) >= 4 and sum(history) >= 30
