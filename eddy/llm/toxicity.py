"""Toxicity: ordinal regression of a severity grade on the words of a text.

A cumulative-link model shares one weight per word between all grades and sets them
apart by ordered thresholds: P(grade > k) = sigmoid(weights . words - threshold[k]).
The expected severity of a text is the sum of these probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.words import PUNCTUATION, by_slices, words
from eddy.sources import read_table

SLOTS = 1 << 17
#: Most labelled documents that the model is fitted on.
FIT_ROWS = 20_000
STEPS = 200


class SeverityModel(NamedTuple):
    """Weight of every word slot, and the ordered thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word slots of every text and the number of the text, both sorted by text."""
    found = words(texts, fold_case=True, separators=PUNCTUATION)
    row = np.repeat(np.arange(len(texts)), np.diff(found.first))
    row, slot = np.divmod(np.unique(row * slots + (found.hashes % np.uint64(slots)).astype(np.int64)), slots)
    return slot, row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ordinal(slot: np.ndarray, row: np.ndarray, grade: np.ndarray, slots: int, steps: int = STEPS) -> SeverityModel:
    """Fit grades 0, 1, 2, ... of texts whose distinct words are given as pairs of slot and text.

    Accelerated proximal gradient steps maximise the likelihood under an L1 penalty, which
    leaves weight only on words that many graded texts bear out. A word's step size follows from how
    often it occurs. The penalty falls with the root of the number of texts, as chance
    correlations do.
    """
    n, top = len(grade), int(grade.max(initial=0))
    if not top:
        return SeverityModel(np.zeros(slots), np.empty(0))
    texts = np.arange(n)
    penalty = 0.02 / np.sqrt(n)
    curvature = np.maximum(np.bincount(slot, np.bincount(row, minlength=n)[row], minlength=slots) / (4 * n), 1e-9)
    share = np.array([np.clip((grade > k).mean(), 1e-3, 1 - 1e-3) for k in range(top)])
    weights = ahead = np.zeros(slots)
    thresholds = thresholds_ahead = np.log((1 - share) / share) + 1e-3 * np.arange(top)
    momentum = 1.0
    for _ in range(steps):
        score = np.bincount(row, ahead[slot], minlength=n)
        below = np.ones((n, top + 2))  # the chance of a grade under 0, 1, 2, ...
        below[:, 0] = 0
        below[:, 1:-1] = _sigmoid(thresholds_ahead - score[:, None])
        high, low = below[texts, grade + 1], below[texts, grade]
        chance = np.maximum(high - low, 1e-9)
        by_threshold = (np.bincount(grade, low * (1 - low) / chance, minlength=top + 2)
                        - np.bincount(grade + 1, high * (1 - high) / chance, minlength=top + 2))[1:top + 1]
        moved = ahead - np.bincount(slot, (1 - high - low)[row], minlength=slots) / n / curvature
        moved = np.sign(moved) * np.maximum(np.abs(moved) - penalty / curvature, 0)
        moved_thresholds = np.sort(thresholds_ahead - np.clip(by_threshold / n, -1, 1))
        momentum, last = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2, momentum
        ahead = moved + (last - 1) / momentum * (moved - weights)
        thresholds_ahead = np.sort(moved_thresholds + (last - 1) / momentum * (moved_thresholds - thresholds))
        weights, thresholds = moved, moved_thresholds
    return SeverityModel(weights, thresholds)


def fit_severity_model(docs: DataFrame, grades: DataFrame, slots: int = SLOTS, fit_rows: int = FIT_ROWS) -> SeverityModel:
    """Fit on at most ``fit_rows`` documents of ``grades`` (doc_id, grade), chosen by a hash of their id.

    Ids graded more than once take the highest grade; null ids and grades are left out.
    """
    # At most fit_rows rows of two numbers, so they may be broadcast.
    chosen = (grades.dropna(subset=["doc_id", "grade"]).groupBy(F.col("doc_id").alias("_graded"))
              .agg(F.max("grade").cast("int").alias("_grade")).orderBy(F.xxhash64("_graded"), "_graded").limit(fit_rows))

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        def step(part: pa.Array) -> pa.Array:
            slot, row = _features(part, slots)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(part)))])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slot, pa.int32()))

        return by_slices(texts, pa.list_(pa.int32()), step)

    fitted = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_graded"))
              .select("_grade", features("text").alias("slots")).toArrow().combine_chunks())
    lists = fitted["slots"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks or [pa.array([], pa.list_(pa.int32()))])
    slot = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    return fit_ordinal(slot, row, fitted["_grade"].to_numpy().astype(np.int64), slots)


def severity(model: SeverityModel) -> Column:
    """A function for a text column: struct of expected ``severity`` and the likely ``grade``.

    Null and empty texts are judged as texts without words.
    """
    @F.arrow_udf("severity double, grade int")
    def judge(texts: pa.Array) -> pa.Array:
        def step(part: pa.Array) -> pa.Array:
            slot, row = _features(part, len(model.weights))
            score = np.bincount(row, model.weights[slot], minlength=len(part))
            above = _sigmoid(score[:, None] - model.thresholds)
            return pa.StructArray.from_arrays(
                [pa.array(above.sum(axis=1)), pa.array((above >= 0.5).sum(axis=1), pa.int32())], ["severity", "grade"])

        return by_slices(texts, pa.struct([("severity", pa.float64()), ("grade", pa.int32())]), step)

    return judge


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and likely grade of every document, and whether that grade is above zero."""
    docs = read_table(spark, data_dir, "documents")
    grades = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    judged = severity(fit_severity_model(docs, grades))
    return (docs.select("doc_id", judged("text").alias("judged"))
            .select("doc_id", "judged.severity", "judged.grade", (F.col("judged.grade") > 0).alias("toxic")))
