"""A filter that tells tasks which 64-bit numbers are surely not in a table, so that they needn't shuffle them.

It is a table of bits, one of which every number sets. Its size follows the table's number of rows up to a bound;
beyond that more numbers pass that aren't in the table, which costs time but no result, as an exact join follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.words import mix

#: Bits per number, and most bits: 64 MB in the driver and in every Python worker.
SPARSE = 8
MOST_BITS = 1 << 29


def _places(numbers: np.ndarray, bits: int) -> np.ndarray:
    return (mix(numbers.view(np.uint64)) % np.uint64(bits)).astype(np.int64)


def bit_filter(numbers: DataFrame) -> np.ndarray:
    """The filter of the only column of a stored table, which holds no nulls."""
    bits = 1 << min(max(numbers.count() * SPARSE, 64).bit_length(), MOST_BITS.bit_length() - 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(bits // 64, np.uint64)
        for batch in batches:
            at = _places(batch[0].to_numpy(), bits)
            np.bitwise_or.at(found, at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used].view(np.int64))], ["place", "bits"])

    parts = numbers.mapInArrow(fill, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[parts["place"].to_numpy()] = parts["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number can be in the table; never false for one that is."""
    at = _places(numbers, len(table) * 64)
    return (table[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0
