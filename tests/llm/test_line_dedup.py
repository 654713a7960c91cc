"""Line dedup against a plain search for repeated runs."""

import random

import pytest

from eddy.llm.line_dedup import remove_repeated_lines


def plain(docs, min_words):
    """Lines that lie in a run of enough words which also starts at an earlier place."""
    places = [(d, i) for d, (_, text) in enumerate(docs) if text is not None for i in range(len(text.split("\n")))]
    lines = [None if text is None else text.split("\n") for _, text in docs]
    gone = set()
    for at, (d, i) in enumerate(places):
        for e, j in places[:at]:
            n = words = 0
            while i + n < len(lines[d]) and j + n < len(lines[e]) and lines[d][i + n] == lines[e][j + n]:
                words += len(lines[d][i + n].split())
                n += 1
            if words >= min_words:
                gone |= {(d, i + k) for k in range(n)}
    return {doc_id: text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (d, i) not in gone)
            for d, (doc_id, text) in enumerate(docs)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_plain_search(spark, seed):
    chance = random.Random(seed)
    passages = [[" ".join(chance.choices("abcd", k=chance.randint(0, 3))) for _ in range(12)] for _ in range(3)]
    docs = []
    for doc_id in range(25):
        text = []
        for _ in range(chance.randint(0, 4)):
            a = chance.randint(0, 11)
            text += chance.choice(passages)[a:a + chance.randint(1, 12)]
            text += [f"own {chance.random()}"] * chance.randint(0, 1)
        docs.append((doc_id, "\n".join(text)))
    got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 7)
    assert {r.doc_id: r.text for r in got.collect()} == plain(docs, 7)


def test_odd_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(60))
    docs = [(None, long_line), (1, long_line), (2, None), (3, ""), (3, ""), (4, f"a\n{long_line}\nb"), (5, "a\nb"), (5, "a\nb")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, removed string, line int")
    rows = remove_repeated_lines(frame).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in rows), key=str) == sorted(
        [(0, long_line), (1, ""), (2, None), (3, ""), (3, ""), (4, "a\nb"), (5, "a\nb"), (5, "a\nb")], key=str)
    assert [r.line for r in rows] == [1] * 8


@pytest.mark.parametrize("doc_id", [1, None])
def test_repeated_rows_with_short_lines(spark, doc_id):
    passage = "\n".join(f"short line {i}" for i in range(60))
    docs = [(doc_id, passage), (doc_id, passage), (2, f"before\n{passage}\nafter")]
    rows = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted([*docs[:2], (2, "before\nafter")], key=str)


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
