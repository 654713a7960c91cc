"""Importance resampling: draw the documents whose words fall like those of a target corpus.

Every run of words is a feature that falls into one of a fixed number of buckets. A bucket's gain is
the log ratio of its share of the target's features to its share of the documents' features,
and a document weighs the mean gain of its features. Gumbel noise, fixed by the document's id,
is added to the weight, so that the highest scores are a draw without replacement.

Features are found for a batch of texts at once: the texts are joined with a separator, one
regular expression finds all words, and runs that reach into the next text are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.hashed_counts import hashed_counts
from eddy.llm.words import by_slices, slices
from eddy.session import new_scratch_path
from eddy.sinks.tables import write_table
from eddy.sources import read_table

BUCKETS = 10_000
BLOCK_BYTES = 1 << 22
#: Letters a to z, digits and every character beyond ASCII, in UTF-8.
WORD = re.compile(rb"([0-9a-z\x80-\xff]+)")
SEPARATOR = re.compile(rb"[^0-9a-z\x80-\xff]")


class Features(NamedTuple):
    """Bucket and text number of features; ``words`` holds the text number of each word."""

    bucket: np.ndarray
    row: np.ndarray
    words: np.ndarray


def _blocks(joined: bytes) -> Iterator[bytes]:
    """Parts of some megabytes that never cut a word."""
    start = 0
    while start < len(joined):
        gap = SEPARATOR.search(joined, start + BLOCK_BYTES)
        stop = gap.start() if gap else len(joined)
        yield joined[start:stop]
        start = stop


def features(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> Iterator[Features]:
    """The runs of 1 to ``longest`` words of every text, A-Z in lower case, null being empty."""
    parts = texts.fill_null("").cast(pa.binary()).to_pylist()
    ends = np.cumsum([len(part) + 1 for part in parts])
    done, kept_words, kept_rows = 0, [], np.empty(0, np.int64)
    for block in _blocks(b"\n".join(parts).lower()):
        # Gaps and words take turns, so the running length of all pieces places every word.
        pieces = WORD.split(block)
        after = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        new_rows = np.searchsorted(ends, done + after[0:-1:2], side="right")
        words, rows, old = kept_words + pieces[1::2], np.concatenate([kept_rows, new_rows]), len(kept_words)
        hashes = np.fromiter(map(crc32, words), np.int64, len(words))
        bucket, row = [hashes[old:] % buckets], [new_rows]
        for n in range(2, longest + 1):
            # The checksum of a longer run goes on from that of its first words.
            hashes = np.fromiter(map(crc32, map(b"".join, zip(repeat(b" "), words[n - 1:])), hashes.tolist()),
                                 np.int64, max(len(words) - n + 1, 0))
            inside = rows[n - 1:] == rows[:len(hashes)]
            inside[:max(old - n + 1, 0)] = False
            bucket.append(hashes[inside] % buckets)
            row.append(rows[:len(hashes)][inside])
        yield Features(np.concatenate(bucket), np.concatenate(row), new_rows)
        done += len(block)
        if longest > 1:
            kept_words, kept_rows = words[1 - longest:], rows[1 - longest:]


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandfold log ratio of target to documents for every bucket, rounded down.

    Both take a ``text`` column. Every bucket counts one more feature than it has, so none is empty.
    """
    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for part in slices(batch["text"]):
            for found in features(part, longest, buckets):
                counts[0] += np.bincount(found.bucket, minlength=buckets)

    s, t = (hashed_counts(rows.select("text"), buckets, 1, add)[0].tolist() for rows in (docs, target))
    all_s, all_t = sum(s) + buckets, sum(t) + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t, strict=True)])


def weigh(gains: np.ndarray, longest: int = 1) -> Column:
    """A function for a text column that returns ``n_words``, ``n_features`` and ``weight``.

    The weight is the mean gain, rounded down; a text without words weighs 0.
    """
    def step(texts: pa.Array) -> pa.Array:
        n = len(texts)
        n_words, n_features, total = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for found in features(texts, longest, len(gains)):
            n_words += np.bincount(found.words, minlength=n)
            n_features += np.bincount(found.row, minlength=n)
            total += np.bincount(found.row, gains[found.bucket], minlength=n).astype(np.int64)
        columns = [n_words, n_features, total // np.maximum(n_features, 1)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    kind = pa.struct([(name, pa.int64()) for name in ("n_words", "n_features", "weight")])

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        return by_slices(texts, kind, step)

    return weighed


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandfold Gumbel noise of a document, rounded down; the same id and seed give the same noise."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(docs: DataFrame, target: DataFrame, path: str, percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Rank the drawn documents of ``docs`` (doc_id, text) by score, towards ``target`` (text).

    ``percent`` of the documents with at least ``least_words`` words are drawn. Returns one row for each row
    of ``docs``: ``doc_id, n_features, weight, score, rank``, the rank being null for those not
    drawn. Of equal scores the smaller id comes first, null before all. Repeated rows are
    documents of their own. ``path`` takes the scores, which are needed twice.
    """
    found = weigh(bucket_gains(docs, target, longest, buckets), longest)("text")
    scored = write_table(
        docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), path)

    # One row per score: with 64-bit counts, gains and noise leave fewer than 300,000 whole numbers.
    by_score = Window.orderBy(F.desc("score"))
    eligible = F.col("n_words") >= least_words
    places = (scored.filter(eligible).groupBy("score").agg(F.count("*").alias("n"))
              .select(F.col("score").alias("_score"),
                      (F.sum("n").over(by_score) - F.col("n")).alias("_before"),
                      F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("_drawn"))
              .filter("_before < _drawn"))
    placed = scored.join(F.broadcast(places), eligible & (F.col("score") == F.col("_score")), "left")
    within = Window.partitionBy("score").orderBy("doc_id", "n_features")
    rank = F.col("_before") + F.row_number().over(within)
    columns = ["doc_id", "n_features", "weight", "score"]
    high = placed.filter("_before is not null").select(*columns, F.when(rank <= F.col("_drawn"), rank).alias("rank"))
    return high.unionByName(placed.filter("_before is null").select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of all documents, towards the texts of ``benchmark``."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                    new_scratch_path(spark, "importance-resampling"))
