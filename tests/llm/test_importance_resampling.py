"""The draw, compared with a plain version that reads one text at a time."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest

from eddy.llm import importance_resampling
from eddy.llm.importance_resampling import features, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
# Made-up texts: null, empty, repeated, with words beyond ASCII and separators at both ends.
TEXTS = [None, "", "  ", "Café au lait, CAFÉ au lait", "x" * 50, "a1 b2\nc3", *[f"word{i % 7} and the rest {i % 3} " * (i % 9) for i in range(60)]]


def plain_features(text: str | None, longest: int) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs: list, target: list, percent: int, buckets: int, longest: int) -> dict:
    def bucket(x: str) -> int:
        return crc32(x.encode()) % buckets

    s, t = (Counter(bucket(f) for text in texts for f in plain_features(text, longest)) for texts in ([d[1] for d in docs], target))
    big_s, big_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in range(buckets)}
    rows, drawable = {}, []
    for doc_id, text in docs:
        found = plain_features(text, longest)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = (len(found), weight, score, None)
        if len(plain_features(text, 1)) >= 20:
            drawable.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawable)[:percent * len(drawable) // 100], 1):
        rows[doc_id] = (*rows[doc_id][:3], rank)
    return rows


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_version(spark, scratch, longest):
    docs, target = list(enumerate(TEXTS)), ["the rest of the word3", None, "café"]
    got = resample(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3),
                   spark.createDataFrame([(t,) for t in target], "text string"), scratch, percent=40, longest=longest, buckets=500)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_draw(docs, target, 40, 500, longest)


@pytest.mark.parametrize("block", [1, 7, 1 << 22])
def test_features_across_blocks(monkeypatch, block):
    monkeypatch.setattr(importance_resampling, "BLOCK_BYTES", block)
    got = [Counter() for _ in TEXTS]
    for found in features(pa.array(TEXTS), 3, 1 << 32):
        for row, bucket in zip(found.row.tolist(), found.bucket.tolist(), strict=True):
            got[row][bucket] += 1
    assert got == [Counter(crc32(f.encode()) for f in plain_features(text, 3)) for text in TEXTS]


def test_empty_and_repeated_rows(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none, f"{scratch}/none").count() == 0
    twice = spark.createDataFrame([(None, "a b c " * 9)] * 3 + [(5, "a b c " * 9)] * 2, "doc_id long, text string")
    assert sorted(r.rank for r in resample(twice, none, f"{scratch}/twice", percent=100).collect()) == [1, 2, 3, 4, 5]
