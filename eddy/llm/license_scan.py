"""License scan: find the passages of a text that repeat a known license or license notice.

Texts and templates are compared as sets of word pairs, in lower case and without
punctuation, by the Dice coefficient. A passage is as long as the template that it is compared
with. A passage that is similar enough shares a least number of word pairs with its template,
which follows from the template's size; texts that hold fewer are not compared with it.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.license_templates import TEMPLATES
from eddy.llm.words import PUNCTUATION, by_slices, ngrams, words
from eddy.sources import read_table

THRESHOLD = 0.8
#: A word as :func:`eddy.llm.words.words` finds it with ``PUNCTUATION`` as separators.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

FOUND = "array<struct<license string, similarity double, start long, length long>>"
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("start", pa.int64()), ("length", pa.int64())]))


class Template(NamedTuple):
    """The distinct word pairs of a template in order of their hash, and how many it has with repeats."""

    license: str
    pairs: np.ndarray
    length: int


class Passage(NamedTuple):
    """A run of word pairs that resembles a template."""

    similarity: float
    start: int
    length: int
    license: str


def _prepare(templates: tuple[tuple[str, str], ...]) -> list[Template]:
    found = ngrams(words(pa.array([text for _, text in templates]), fold_case=True, separators=PUNCTUATION), 2)
    runs = [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    return [Template(name, np.unique(run), len(run)) for (name, _), run in zip(templates, runs, strict=True)]


def _distinct_in_windows(before: np.ndarray, at: np.ndarray, n: int, size: int) -> np.ndarray:
    """For every window of ``size`` places among ``n``, how many different values lie in it at the places ``at``.

    ``before`` tells where a place's value occurred last, -1 if never.
    """
    change = np.zeros(n + 2, np.int64)
    first = np.maximum(at - size + 1, before[at] + 1)
    np.add.at(change, first, 1)
    np.add.at(change, np.maximum(at + 1, first), -1)
    return np.cumsum(change)[:n - size + 1]


def _passages(pairs: np.ndarray, template: Template, threshold: float) -> list[Passage]:
    """Passages of a text that resemble the template, the most similar first, without overlap."""
    n, size = len(pairs), min(template.length, len(pairs))
    order = np.argsort(pairs, kind="stable")
    before = np.full(n, -1)
    same = pairs[order][1:] == pairs[order][:-1]
    before[order[1:][same]] = order[:-1][same]
    shared = _distinct_in_windows(before, np.flatnonzero(np.isin(pairs, template.pairs)), n, size)
    similarity = 2 * shared / (_distinct_in_windows(before, np.arange(n), n, size) + len(template.pairs))
    found = []
    while similarity.max(initial=0) >= threshold:
        start = int(similarity.argmax())
        found.append(Passage(float(similarity[start]), start, size, template.license))
        similarity[max(0, start - size + 1):start + size] = 0
    return found


def _best(passages: list[Passage]) -> list[Passage]:
    """Of overlapping passages the most similar, then the longest; in the order of the text."""
    kept: list[Passage] = []
    for new in sorted(passages, key=lambda p: (-p.similarity, -p.length, p.start, p.license)):
        if all(new.start + new.length < old.start or old.start + old.length < new.start for old in kept):
            kept.append(new)
    return sorted(kept, key=lambda p: p.start)


def find_licenses(templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD) -> Column:
    """A function for a text column: the licenses found, with their similarity and place in characters.

    ``templates`` pairs a license's name with a text of at least two words; a license may have several. Null, empty and
    one-word texts hold no license. Of overlapping passages the most similar one counts.
    """
    prepared = _prepare(templates)
    known = np.unique(np.concatenate([t.pairs for t in prepared]))

    def scan(texts: pa.Array) -> pa.Array:
        found = ngrams(words(texts, fold_case=True, separators=PUNCTUATION), 2)
        place = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
        hits = np.flatnonzero(known[place] == found.hashes)
        pairs, row = found.hashes[hits], np.searchsorted(found.first, hits, side="right") - 1
        passages: dict[int, list[Passage]] = {}
        for template in prepared:
            counts = np.bincount(row[np.isin(pairs, template.pairs)], minlength=len(texts))
            # 2 * shared / (passage + template) >= threshold, where the passage has at least what it shares.
            least = threshold * len(template.pairs) / (2 - threshold)
            for i in np.flatnonzero(counts >= least).tolist():
                passages.setdefault(i, []).extend(_passages(found.hashes[found.first[i]:found.first[i + 1]], template, threshold))
        result: list[list[dict]] = [[] for _ in range(len(texts))]
        for i, some in passages.items():
            if some:
                spans = [m.span() for m in WORD.finditer(texts[i].as_py())]
                # A run of n word pairs has n + 1 words.
                result[i] = [{"license": p.license, "similarity": p.similarity, "start": spans[p.start][0],
                              "length": spans[p.start + p.length][1] - spans[p.start][0]} for p in _best(some)]
        return pa.array(result, _FOUND)

    @F.arrow_udf(FOUND)
    def licenses(texts: pa.Array) -> pa.Array:
        return by_slices(texts, _FOUND, scan)

    return licenses


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licenses that its text holds."""
    return read_table(spark, data_dir, "documents").select("doc_id", find_licenses()("text").alias("licenses"))
