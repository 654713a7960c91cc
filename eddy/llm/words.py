"""Words and word n-grams of a column of texts, as NumPy arrays of 64-bit hashes.

The arrays are computed from Arrow's UTF-8 buffers, for all texts of a batch at
once. A word is a run of bytes that are not separators; by default these are
the space and U+0009 to U+000D, so every other character, ASCII or not, belongs to a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text that is worked on at once. Workers keep the memory of their largest arrays, which take many times as much.
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 18

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Text i has the words ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.cumprod(np.full(BLOCK_BYTES * 2, _BASE))
_INVERSES = np.cumprod(np.full(BLOCK_BYTES * 2, _INVERSE))


def _powers(table: np.ndarray, base: np.uint64, n: int) -> np.ndarray:
    return table[:n] if n <= len(table) else np.cumprod(np.full(n, base))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, null ones being empty, and where each text starts and ends."""
    texts = texts.fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a column, of about ``most_bytes`` of text each, never less than one row."""
    bounds = utf8(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most_bytes)))
        yield texts.slice(start, min(stop, len(texts)) - start)
        start = stop


def by_slices(texts: pa.Array, kind: pa.DataType, step: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``step`` to part after part, so that its working arrays stay small."""
    parts = [step(part) for part in slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def words(texts: pa.Array, fold_case: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Hashes of the words of every text; ``fold_case`` treats A-Z as a-z."""
    data, bounds = utf8(texts)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = ~separators[data]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    follows = np.concatenate([[False], inside[:-1]])
    follows[filled] = False
    starts = np.flatnonzero(inside & ~follows)
    goes_on = np.concatenate([inside[1:], [False]])
    goes_on[filled[1:] - 1] = False
    ends = np.flatnonzero(inside & ~goes_on) + 1
    return Words(hash_runs(data, starts, ends, fold_case), np.searchsorted(starts, bounds))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of every run, given in order and without overlap."""
    values = _BYTE_VALUES[LOWER] if fold_case else _BYTE_VALUES
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        # A run's hash is a polynomial in its bytes: the difference of two running sums,
        # shifted back to the run's start.
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + BLOCK_BYTES)))
        n = int(ends[j - 1] - a)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data[a:a + n]] * _powers(_POWERS, _BASE, n))])
        hashes[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * _powers(_INVERSES, _INVERSE, n)[starts[i:j] - a]
        i = j
    return mix(hashes)


def ngrams(found: Words, n: int) -> Words:
    """Hashes of every run of ``n`` words; a shorter text has its whole sequence as the only one."""
    counts = np.diff(found.first)
    grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(grams)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], grams)
    end = np.repeat(found.first[1:], grams)
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        there = at + k < end
        word = np.where(there, found.hashes[np.minimum(at + k, max(len(found.hashes) - 1, 0))], np.uint64(0)) if len(at) else total
        total = total * _BASE + word
    return Words(mix(total), first)
