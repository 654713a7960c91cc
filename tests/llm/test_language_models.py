"""Measures and scores of texts and URLs, compared with plain Python over the same rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from eddy.llm import url_filter
from eddy.llm.gram_counts import frequent_grams, places
from eddy.llm.quality_rules import QualityModel, fit_quality_model, judge_quality
from eddy.llm.url_filter import ORDER, SMOOTHING, filter_urls, fit_url_model, url_score, with_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_of_quality(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a b c", "a b c a b c", "é# é# é#\n\x85  x\né# é# é#", "one two " * 200_000]
    texts += ["".join(rng.choice(["a", "b", "é", "𝄞", " ", " ", "\n", "\x0b", "#", "<"]) for _ in range(rng.randrange(400))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = judge_quality(QualityModel(np.empty(0, np.uint64), np.zeros(1), -math.inf))
    got = {r.doc_id: tuple(r.rules) for r in docs.select("doc_id", judged("text").alias("rules")).collect()}
    for i, text in enumerate(texts):
        *measures, score, failed, kept = got[i]
        assert (*measures, failed) == _measures(text)
        assert (score, kept) == (0, not failed)


def test_quality_score_is_the_mean_log_ratio(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh" if i % 2 else "efghijkl", k=rng.randrange(60))) for i in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(70, None)], "doc_id long, quality int")
    # Few enough n-grams that the rare pairs are left out.
    model = fit_quality_model(docs, labels, 128)
    grams = [(w := text.split()) + [f"{a} {b}" for a, b in zip(w, w[1:])] + ([f"{w[0]} alone"] if len(w) == 1 else []) for text in texts]
    counts = Counter(g for found in grams for g in found)
    frequent = [g for g, n in counts.items() if n >= counts.total() / 128]
    assert 0 < len(model.known) == len(frequent) < len(counts)
    assert sorted(model.ratios[:-1])[0] < 0 < sorted(model.ratios[:-1])[-1]
    judged = {r.doc_id: r.score for r in docs.select("doc_id", judge_quality(model)("text")["score"].alias("score")).collect()}
    good, bad = ([judged[i] for i in range(60) if i % 2 == q] for q in (1, 0))
    assert min(good) >= 0 or np.mean(good) > np.mean(bad)


def test_quality_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, "a b " * 40)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for rows in (docs, docs.limit(0)):
        assert fit_quality_model(rows, labels).threshold == -math.inf


def test_frequent_grams_are_counted_exactly(spark):
    values = [(i * i % 37, i % 2 == 0) for i in range(2000)]
    rows = spark.createDataFrame(values, "x long, odd boolean").repartition(5)

    def grams(batch):
        x, odd = (batch[c].to_numpy(zero_copy_only=False) for c in ("x", "odd"))
        return [(0, x[odd].astype(np.uint64)), (1, x[~odd].astype(np.uint64))]

    known, counts = frequent_grams(rows, 2, 80, grams)
    plain, each = Counter(x for x, _ in values), Counter(values)
    assert known.tolist() == sorted(x for x, n in plain.items() if n >= 80)
    assert counts.T.tolist() == [[each[x, True], each[x, False]] for x in known.tolist()]
    assert places(known, np.array([known[0], 99], np.uint64)).tolist() == [0, len(known)]


def _plain_score(url, learned):
    data, total = url.encode(), 0.0
    for sign, urls in ((-1, learned[False]), (1, learned[True])):
        runs = Counter(u[i:i + n] for u in urls for n in range(1, ORDER + 2) for i in range(len(u) - n + 1))
        for i in range(len(data)):
            p = 1 / 256
            for k in range(min(i, ORDER) + 1):
                before = runs[data[i - k:i]] if k else sum(map(len, urls))
                p = (runs[data[i - k:i + 1]] + SMOOTHING * p) / (before + SMOOTHING)
            total += sign * math.log(p)
    return total / max(len(data), 1)


def test_url_scores_equal_plain_ones(spark):
    rows = [(f"http://{'shop' if i % 2 else 'news'}{i % 7}.example/{'é' * (i % 3)}{i}", i % 2 == 0) for i in range(60)]
    decided = spark.createDataFrame(rows, "url string, accepted boolean").repartition(3)
    held = {r.url for r in decided.selectExpr("url", "pmod(xxhash64(url), 5) = 0 as held").filter("held").collect()}
    learned = {kind: [u.encode() for u, accepted in rows if accepted == kind and u not in held] for kind in (False, True)}
    score = url_score(fit_url_model(decided))
    asked = ["", "x", "ab", rows[3][0], rows[4][0], "http://new.example/ü"]
    got = {r.url: r.score for r in spark.createDataFrame([(u,) for u in asked], "url string").select("url", score("url").alias("score")).collect()}
    for url in asked:
        assert got[url] == pytest.approx(_plain_score(url, learned), abs=1e-9)


def test_rare_runs_count_in_url_scores(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BLOCK_BYTES", 200)
    rows = [(f"http://{'shop' if i % 2 else 'news'}{i % 7}.example/{'é' * (i % 3)}{i * i}", i % 2 == 0) for i in range(60)]
    decided = spark.createDataFrame(rows, "url string, accepted boolean").repartition(3)
    held = {r.url for r in decided.selectExpr("url", "pmod(xxhash64(url), 5) = 0 as held").filter("held").collect()}
    learned = {kind: [u.encode() for u, accepted in rows if accepted == kind and u not in held] for kind in (False, True)}
    # So few runs are held in memory that most are looked up.
    model, whole = fit_url_model(decided, 50), fit_url_model(decided)
    assert 0 < len(model.known) < model.rare.count()
    assert model.threshold == whole.threshold
    asked = [None, "", "x", *[url for url, _ in rows], rows[3][0], "http://new.example/ü"]
    got = with_scores(spark.createDataFrame(list(enumerate(asked)), "page_id long, url string"), model).collect()
    assert sorted(r.page_id for r in got) == list(range(len(asked)))
    for row in got:
        assert row.score == pytest.approx(_plain_score(row.url or "", learned), abs=1e-9)


def test_no_pages_and_very_long_urls(spark):
    schema = "page_id long, url string, host string"
    assert filter_urls(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "http://a.com/" + "x" * 3_000_000, "clash"), (1, "http://a.com/", None), (None, "http://b.net/fr/", None)]
    got = filter_urls(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id or 0, r.host, r.verdict) for r in got) == [(0, "b.net", "block"), (1, "a.com", "allow"), (1, "a.com", "allow")]
