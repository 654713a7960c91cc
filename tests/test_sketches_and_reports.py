"""Sketch accuracy against exact answers, and feed reports."""

import random

from pyspark.sql import functions as F

from eddy.operators import sketches, topk


def test_heavy_hitters_bound(spark):
    rng = random.Random(5)
    words = []
    for _ in range(40_000):
        r = rng.random()
        words.append("ok" if r < 0.1 else ("hot" if r < 0.13 else f"w{rng.randint(0, 5000)}"))
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    k = 200
    est = {r.word: (r.n_est, r.total) for r in sketches.heavy_hitter_counts(df, "word", k).collect()}
    total = len(words)
    for word, exact in {"ok": words.count("ok"), "hot": words.count("hot")}.items():
        n_est, t = est[word]
        assert t == total
        assert exact - total / (k + 1) <= n_est <= exact


def test_distinct_estimate_exact_when_small(spark):
    df = spark.createDataFrame([(i % 7, f"w{i % 100}") for i in range(5000)], "g int, w string")
    got = {r.g: r.d for r in df.groupBy("g").agg(sketches.distinct_estimate("w").alias("d")).collect()}
    exact = {r.g: r.d for r in df.groupBy("g").agg(F.countDistinct("w").alias("d")).collect()}
    assert got == exact


def test_distinct_estimate_within_bound(spark):
    df = spark.range(200_000).select((F.col("id") % 50_000).cast("string").alias("w"))
    est = df.agg(sketches.distinct_estimate("w")).first()[0]
    assert abs(est - 50_000) <= 0.05 * 50_000


def test_top_k_two_levels(spark):
    rows = [("h1", f"w{i}", (i * 37) % 101) for i in range(300)] + [("h2", "a", 5), ("h2", "b", 5)]
    df = spark.createDataFrame(rows, "hour string, word string, n long")
    got = topk.top_k(df, ["hour"], [F.col("n").desc(), F.col("word").asc()], 3, ["word"], buckets=8)
    by_hour = {}
    for r in got.collect():
        by_hour.setdefault(r.hour, []).append((r["rank"], r.word, r.n))
    expected = sorted(rows[:300], key=lambda x: (-x[2], x[1]))[:3]
    assert sorted(by_hour["h1"]) == [(i + 1, w, n) for i, (_, w, n) in enumerate(expected)]
    assert sorted(by_hour["h2"]) == [(1, "a", 5), (2, "b", 5)]
