"""Counts of hashed features over a whole table, in a fixed number of slots.

Every task adds up its own rows and hands on one row per used slot, so the
shuffle carries sums, and the result has at most ``slots`` rows whatever the
table's size. That bound is what makes it safe to hold the result in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task hands on at once.
BATCH_ROWS = 1 << 16


def hashed_counts(rows: DataFrame, slots: int, classes: int,
                  add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """Sum what ``add(batch, counts)`` puts into ``counts[class, slot]`` over all rows."""
    names = [f"n{k}" for k in range(classes)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((classes, slots), np.int64)
        for batch in batches:
            add(batch, counts)
        used = np.flatnonzero(counts.any(axis=0))
        for start in range(0, len(used), BATCH_ROWS):
            part = used[start:start + BATCH_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, counts[:, part])], ["slot", *names])

    schema = ", ".join(f"{name} long" for name in ["slot", *names])
    sums = rows.mapInArrow(count, schema).groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    total = np.zeros((classes, slots), np.int64)
    if sums.num_rows:
        total[:, sums["slot"].to_numpy()] = [sums[n].to_numpy() for n in names]
    return total
