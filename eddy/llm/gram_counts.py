"""Exact counts of hashed n-grams.

N-grams are told apart by 64-bit hashes, so what a model knows about one n-gram never depends on how
many others there are. A model holds frequent n-grams in memory, chosen by their share of the text, which bounds
its size whatever the size of the corpus. The counts of the others can stay in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gram_counts(rows: DataFrame, classes: int, grams: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]) -> DataFrame:
    """``gram, n0, n1, ...``: how often each hash occurs in each class, where ``grams(batch)`` yields pairs of a class and hashes."""
    names = [f"n{k}" for k in range(classes)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, hashes in grams(batch):
                found, n = np.unique(hashes, return_counts=True)
                none = np.zeros(len(n), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), *[pa.array(n if k == kind else none) for k in range(classes)]], ["gram", *names])

    return rows.mapInArrow(count, ", ".join(f"{name} long" for name in ["gram", *names])).groupBy("gram").agg(*[F.sum(n).alias(n) for n in names])


def all_classes(classes: int) -> Column:
    """How often a hash of :func:`gram_counts` occurs in all classes together."""
    return sum((F.col(f"n{k}") for k in range(1, classes)), F.col("n0"))


def count_arrays(counted: pa.Table, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of rows of :func:`gram_counts`, in order, and their counts as ``counts[class, place]``."""
    known = counted["gram"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    return known[order], np.array([counted[f"n{k}"].to_numpy()[order] for k in range(classes)], np.int64).reshape(classes, len(known))


def frequent_grams(rows: DataFrame, classes: int, least: float,
                   grams: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]) -> tuple[np.ndarray, np.ndarray]:
    """Count what ``grams(batch)`` yields, as pairs of a class and hashes, over all rows.

    Returns the hashes that occur at least ``least`` times, in order, and their counts as ``counts[class, place]``. Give
    ``least`` as a share of all n-grams, since the result is held in memory.
    """
    return count_arrays(gram_counts(rows, classes, grams).filter(all_classes(classes) >= least).toArrow(), classes)


def places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the ordered array ``known``; ``len(known)`` for one that isn't there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, len(known))
