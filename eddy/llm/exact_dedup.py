"""Exact duplicates, found through an index of known texts that is a minimal perfect hash table.

Texts are compared by the SHA-256 digest of their bytes, A-Z in lower case. An index has one
slot for every distinct digest and no empty ones. Digests are dealt to segments of some
thousand; in each segment, small buckets of digests are shifted until all land in slots of their
own, so a lookup needs only the shift of its bucket to know the one slot where its digest
can be. The slot holds the full digest, which is compared, and the document that stands for it.

Both parts of an index are tables, so lookups are joins that Spark spreads over the cluster.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eddy.llm.words import LOWER, by_slices, utf8
from eddy.session import new_scratch_path
from eddy.sinks.tables import write_table
from eddy.sources import read_table

#: Digests in a segment, and in a bucket, on average.
SEGMENT = 4096
BUCKET = 4
PRIME = (1 << 31) - 1


class DigestIndex(NamedTuple):
    """``shifts``: segment, bucket, n_slots, salt, shift. ``slots``: segment, slot, digest, keep_id, n_known."""

    segments: int
    shifts: DataFrame
    slots: DataFrame


@F.arrow_udf(StringType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of every text in UTF-8 with A-Z in lower case, in hexadecimal; null counts as empty."""
    def step(part: pa.Array) -> pa.Array:
        data, bounds = utf8(part)
        lower = memoryview(LOWER[data])
        return pa.array([hashlib.sha256(lower[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())

    return by_slices(texts, pa.string(), step)


def _word(digest: Column, k: int) -> Column:
    """The k-th 32-bit number of a digest."""
    return F.conv(digest.substr(1 + 8 * k, 8), 16, 10).cast("long")


def _slot(first: np.ndarray | Column, second: np.ndarray | Column, salt, n_slots, shift):
    """The slot of a digest under a bucket's shift, for arrays and for columns alike."""
    factor = 2 * salt + 1
    turns = (shift - shift % n_slots) / n_slots if isinstance(shift, Column) else shift // n_slots
    turns = turns.cast("long") if isinstance(turns, Column) else turns
    return ((first * factor) % PRIME % n_slots + turns * ((second * factor) % PRIME % n_slots) + shift) % n_slots


def _shifts(bucket: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[int, np.ndarray]:
    """A salt, and for each digest its bucket's shift, so that no two digests share a slot."""
    n = len(bucket)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    groups.sort(key=len, reverse=True)
    ahead = np.arange(n)
    for salt in range(1 << 20):
        free, shifts = np.ones(n, bool), np.zeros(n, np.int64)
        for members in groups:
            for turns in range(64):
                at = _slot(first[members], second[members], salt, n, turns * n)
                if len(np.unique(at)) == len(at):
                    fits = free[(at[:, None] + ahead) % n].all(axis=0)
                    if fits.any():
                        shift = int(np.argmax(fits))
                        free[(at + shift) % n] = False
                        shifts[members] = turns * n + shift
                        break
            else:
                break  # two digests of the bucket never part under this salt
        else:
            return salt, shifts
    raise ValueError("the segment holds a digest twice")


def build_index(known: DataFrame, path: str) -> DigestIndex:
    """Index the distinct digests of ``known`` (doc_id, digest) in tables under ``path``.

    A digest's ``keep_id`` is its largest document id, ``n_known`` its number of rows.
    """
    spark = known.sparkSession
    distinct = write_table(known.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n_known")),
                           f"{path}/distinct")
    segments = -(-distinct.count() // SEGMENT) or 1

    def place(table: pa.Table) -> pa.Table:
        bucket, first, second = (table[c].to_numpy() for c in ("bucket", "first", "second"))
        salt, shift = _shifts(bucket, first, second)
        n = len(table)
        columns = {"n_slots": np.full(n, n), "salt": np.full(n, salt), "shift": shift, "slot": _slot(first, second, salt, n, shift)}
        for name, values in columns.items():
            table = table.append_column(name, pa.array(values))
        return table.drop_columns(["first", "second"])

    digest = F.col("digest")
    placed = (distinct.select("digest", "keep_id", "n_known", *_address(digest, segments),
                              _word(digest, 2).alias("first"), _word(digest, 3).alias("second"))
              .groupBy("segment").applyInArrow(place, "digest string, keep_id long, n_known long, segment long, bucket long, "
                                                      "n_slots long, salt long, shift long, slot long"))
    table = write_table(placed, f"{path}/slots")
    shifts = table.select("segment", "bucket", "n_slots", "salt", "shift").distinct()
    return DigestIndex(segments, shifts, spark.read.parquet(f"{path}/slots").select(
        "segment", "slot", F.col("digest").alias("known_digest"), "keep_id", "n_known"))


def _address(digest: Column, segments: int) -> list[Column]:
    return [(_word(digest, 0) % segments).alias("segment"), (_word(digest, 1) % (SEGMENT // BUCKET)).alias("bucket")]


def find_duplicates(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``rows`` (doc_id, digest).

    A text that the index knows belongs to the document in its slot. Texts that it does not know
    are grouped among themselves, and the largest id of each group stays. ``group_size`` counts the
    index's rows of a known text, else the group's. If a row is repeated whole, one copy stays.
    """
    digest = F.col("digest")
    looked_up = (
        rows.select("doc_id", "digest", *_address(digest, index.segments))
        .join(index.shifts, ["segment", "bucket"], "left")
        .withColumn("slot", _slot(_word(digest, 2), _word(digest, 3), F.col("salt"), F.col("n_slots"), F.col("shift")))
        .join(index.slots, ["segment", "slot"], "left")
        .select("doc_id", "digest", (F.col("known_digest") == digest).alias("known"), "keep_id", F.col("n_known").alias("group_size"))
    )
    known = looked_up.filter("known").drop("known")
    new = looked_up.filter("known is null or not known").select("doc_id", "digest")
    groups = new.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = known.unionByName(new.join(groups, "digest"))
    same_row = Window.partitionBy("digest", "doc_id").orderBy("doc_id")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_row) == 1)
    return grouped.select("doc_id", "keep_id", "group_size", kept.alias("kept"), digest.alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every document's text, then look up every document to tell repeats from those that stay."""
    path = new_scratch_path(spark, "exact-dedup")
    docs = read_table(spark, data_dir, "documents")
    rows = write_table(docs.select("doc_id", text_digest("text").alias("digest")), f"{path}/digests")
    return find_duplicates(rows, build_index(rows, path))
