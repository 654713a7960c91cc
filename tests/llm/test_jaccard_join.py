"""The Jaccard join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from eddy.llm import jaccard_join
from eddy.llm.components import components
from eddy.llm.jaccard_join import near_duplicates
from eddy.llm.shingles import part_keys
from eddy.llm.words import Words, mix


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def plain(docs, size, percent):
    sets = {d: shingles(text, size) for d, text in docs}
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    return {d: (len(s), root[d]) for d, s in sets.items()}


@pytest.mark.parametrize(("seed", "size", "percent"), [(1, 3, 90), (2, 2, 80), (3, 1, 60), (4, 1, 50)])
def test_equals_all_pairs(spark, monkeypatch, seed, size, percent):
    monkeypatch.setattr(jaccard_join, "SMALL", 3 if seed % 2 else 32)
    chance = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = []
    for _ in range(6):
        # Made-up copies of copies, so that chains of links and missed links both occur.
        family = [chance.choices(vocabulary, k=chance.randint(3, 60))]
        for _ in range(25):
            words = list(chance.choice(family))
            for _ in range(chance.randint(0, 3)):
                at = chance.randrange(len(words))
                words[at:at + chance.randint(0, 2)] = chance.choices(vocabulary, k=chance.randint(1, 2))
            family.append(words)
        docs += family
    chance.shuffle(docs)
    docs = [(i, " ".join(words)) for i, words in enumerate(docs)]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain(docs, size, percent)
    assert len(got) == len(docs)


def test_odd_rows(spark):
    docs = [(None, "a b c d"), (7, "A B c  d"), (7, "A B c  d"), (8, None), (9, ""), (10, " \n"), (11, "a"), (12, "a"), (None, "only here")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, set int, key int")
    rows = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(frame, 3, 90).collect()]
    assert sorted(rows, key=str) == sorted(
        [(None, 2, 7), (7, 2, 7), (7, 2, 7), (8, 0, 8), (9, 0, 9), (10, 0, 10), (11, 1, 11), (12, 1, 11), (None, 1, None)], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain(spark, scratch):
    links = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(31, 30), (31, 30), (40, 30)], "high long, low long")
    assert {(r.node, r.root) for r in components(links, scratch).collect()} == {(i, 0) for i in range(1, 21)} | {(31, 30), (40, 30)}


def test_parts_of_very_large_sets():
    n = 1_400_000
    hashes = mix(np.arange(n + 5, dtype=np.uint64))
    small = hashes[:1000]
    # Two sets that differ in five shingles, and a small one whose keys don't depend on them.
    keys = part_keys(Words(np.concatenate([hashes[:n], hashes[5:], small]), np.array([0, n, 2 * n, 2 * n + 1000])), 90)
    one, other, last = (keys.hashes[a:b] for a, b in zip(keys.first[:-1], keys.first[1:], strict=True))
    assert len(np.intersect1d(one, other))
    assert np.array_equal(last, part_keys(Words(small, np.array([0, 1000])), 90).hashes)


def test_texts_with_a_common_passage_do_not_meet(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(30))
    # Made-up texts: an own beginning before the same passage, and one close pair.
    docs = [(d, " ".join(f"d{d}w{i}" for i in range(60)) + " " + passage) for d in range(80)]
    docs.append((80, docs[0][1] + " end"))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    signed = jaccard_join._signatures(frame, 3).withColumnRenamed("doc_id", "set")
    pairs = jaccard_join._first_pairs(frame, signed.withColumn("doc_id", signed["set"]), 3, 90, str(tmp_path))
    assert [(r["set"], r["pivot"]) for r in pairs.collect()] == [(80, 0)]
