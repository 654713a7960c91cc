"""Quality rules: measures of repetition and symbols, and a likelihood ratio against trusted text.

Two multinomials over hashed words and word pairs are counted, one from trusted
documents and one from the whole corpus. They tell apart the n-grams that are frequent in the
corpus; all others count as one. A document's score is the mean, over its n-grams, of
log p(trusted) - log p(corpus): above zero it reads like the trusted text, far below
zero it is made of what trusted text lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.calibration import best_cut
from eddy.llm.gram_counts import frequent_grams, places
from eddy.llm.hashed_counts import hashed_counts
from eddy.llm.words import by_slices, ngrams, slices, utf8, words
from eddy.sources import read_table

#: Most n-grams that the model tells apart: those that make up at least this part of all.
MOST_GRAMS = 1 << 18
#: Most labelled documents of either class that fitting looks at.
FIT_ROWS = 20_000
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WHITE = " \t\n\v\f\r"

JUDGED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "score double, base_failed boolean, kept boolean")


class QualityModel(NamedTuple):
    """Known n-grams by hash, their log ratios with that of all others last, and the score from which a document is kept."""

    known: np.ndarray
    ratios: np.ndarray
    threshold: float


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the single words and word pairs of every text, with the number of the text."""
    found = words(texts)
    grams = [found, ngrams(found, 2)]
    row = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(g.first)) for g in grams])
    return np.concatenate([g.hashes for g in grams]), row


def _scores(texts: pa.Array, known: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    grams, row = _grams(texts)
    n = np.bincount(row, minlength=len(texts))
    return np.bincount(row, ratios[places(known, grams)], minlength=len(texts)) / np.maximum(n, 1)


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_grams: int = MOST_GRAMS, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Count both multinomials and calibrate the threshold on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 trusted, 0 rejected, null unknown). At most
    ``fit_rows`` documents of each class are used, chosen by a hash of their id; half of the
    trusted ones are counted, the other half and the rejected ones set the threshold. The corpus
    counts cover every document. Without labels of both classes every score passes.
    """
    # The chosen ids are at most 2 * fit_rows rows of two numbers, so they may be broadcast.
    chosen = [labels.filter(F.col("quality") == q).select(F.col("doc_id").alias("_labelled"), F.lit(q).alias("_quality"))
              .distinct().orderBy(F.xxhash64("_labelled"), "_labelled").limit(fit_rows) for q in (0, 1)]
    chosen = (chosen[0].union(chosen[1]).groupBy("_labelled").agg(F.min("_quality").alias("_quality"))
              .withColumn("_counted", (F.col("_quality") == 1) & (F.xxhash64("_labelled", F.lit(1)) % 2 == 0)))
    marked = (docs.select("doc_id", "text")
              .join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"), "left")
              .select("text", F.coalesce("_counted", F.lit(False)).alias("counted"), "_quality"))

    def grams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        done, counted = 0, batch["counted"].to_numpy(zero_copy_only=False)
        for part in slices(batch["text"]):
            found, row = _grams(part)
            trusted = counted[done + row]
            yield 0, found[~trusted]
            yield 1, found[trusted]
            done += len(part)

    # An n-gram is no more frequent than all that share its slot, so only those in well-filled slots need counts of their own.
    slots = 4 * most_grams

    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for kind, found in grams(batch):
            counts[kind] += np.bincount((found % np.uint64(slots)).astype(np.int64), minlength=slots)

    texts = marked.select("text", "counted")
    filled = hashed_counts(texts, slots, 2, add)
    totals = filled.sum(axis=1)
    if not totals[1]:
        return QualityModel(np.empty(0, np.uint64), np.zeros(1), -np.inf)
    least = totals.sum() / most_grams
    full = filled.sum(axis=0) >= least

    def candidates(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        return ((kind, found[full[found % np.uint64(slots)]]) for kind, found in grams(batch))

    known, counts = frequent_grams(texts, 2, least, candidates)
    others, trusted = np.column_stack([counts, totals - counts.sum(axis=1)])
    corpus = others + trusted
    ratios = np.log((trusted + 1) / (trusted.sum() + len(trusted))) - np.log((corpus + 1) / (corpus.sum() + len(corpus)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return by_slices(texts, pa.float64(), lambda part: pa.array(_scores(part, known, ratios)))

    held = marked.filter(F.col("_quality").isNotNull() & ~F.col("counted")).select("_quality", score("text").alias("score")).toArrow()
    quality, scores = held["_quality"].to_numpy(), held["score"].to_numpy()
    return QualityModel(known, ratios, best_cut(scores, quality == 1, quality == 0))


def _repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words, and those lying in a run of three words that the text has more than once."""
    found = words(texts)
    runs = ngrams(found, 3)
    counts = np.diff(found.first)
    repeated = np.zeros(len(texts), np.int64)
    for i in np.flatnonzero(counts > 3):
        run = runs.hashes[runs.first[i]:runs.first[i + 1]]
        order = np.argsort(run)
        same = run[order][1:] == run[order][:-1]
        if same.any():
            again = np.zeros(len(run), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            inside = np.zeros(len(run) + 2, bool)
            for k in range(3):
                inside[k:k + len(run)] |= again
            repeated[i] = inside.sum()
    return counts, repeated


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def judge_quality(model: QualityModel) -> Column:
    """A function for a text column that returns a struct of measures, score and decision.

    A text fails the base rules with under 50 words, or when over half of its words lie in
    three-word runs that it repeats. Of the others, those scoring at least the model's
    threshold are kept. Null counts as a text without words.
    """
    def judge(texts: pa.Array) -> pa.Array:
        data, bounds = utf8(texts)
        n_words, n_repeat_words = _repeated_words(texts)
        # Bytes 10xxxxxx continue a character, so the others count characters.
        characters = np.concatenate([[0], np.cumsum(((data & 0xC0) != 0x80) & ~((data == 32) | ((data > 8) & (data < 14))))])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
        score = _scores(texts, model.known, model.ratios)
        failed = (n_words < 50) | (100 * n_repeat_words > 50 * n_words)
        columns = {
            "n_words": n_words,
            "word_chars": characters[bounds[1:]] - characters[bounds[:-1]],
            "n_symbols": symbols[bounds[1:]] - symbols[bounds[:-1]],
            "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
            "n_repeat_words": n_repeat_words,
            "score": score,
            "base_failed": failed,
            "kept": ~failed & (score >= model.threshold),
        }
        return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    @F.arrow_udf(JUDGED)
    def judged(texts: pa.Array) -> pa.Array:
        kinds = {"double": pa.float64(), "boolean": pa.bool_(), "long": pa.int64()}
        kind = pa.struct([(name, kinds[k]) for name, k in (x.split() for x in JUDGED.split(", "))])
        return by_slices(texts, kind, judge)

    return judged


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: its measures, score and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    judged = judge_quality(fit_quality_model(docs, read_table(spark, data_dir, "labels")))
    rows = docs.select("doc_id", judged("text").alias("rules"))
    return rows.select("doc_id", *[f"rules.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")])
