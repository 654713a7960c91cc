"""Sets of word shingles, and keys by which similar sets meet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eddy.llm.bit_filter import may_hold
from eddy.llm.words import Words, mix, ngrams, words

#: Sizes from one power of this number to the next are divided into as many parts.
BAND = 1.25
#: 64-bit numbers that hold the parities of a set.
PARITY_WORDS = 16


def shingle_sets(texts: pa.Array, size: int) -> Words:
    """The distinct shingles of every text in rising order.

    A text with fewer than ``size`` words has its whole sequence as one shingle, and a text without words has none.
    """
    found = ngrams(words(texts, fold_case=True), size)
    row = np.repeat(np.arange(len(texts)), np.diff(found.first))
    order = np.lexsort((found.hashes, row))
    hashes, row = found.hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return Words(hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1)))


def set_keys(sets: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit numbers for every set, which equal sets share."""
    keys = []
    for salt in (0, 0x5851F42D4C957F2D):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.hashes ^ np.uint64(salt)))])
        keys.append((total[sets.first[1:]] - total[sets.first[:-1]]).view(np.int64))
    return keys[0], keys[1]


def parities(sets: Words) -> np.ndarray:
    """``PARITY_WORDS`` numbers for every set: bit i tells whether an odd number of its shingles hash to i.

    Where two sets differ in a bit they differ in a shingle, so the bits never overstate how much they differ.
    """
    row = np.repeat(np.arange(len(sets.first) - 1), np.diff(sets.first))
    bit = mix(sets.hashes ^ np.uint64(0x9FB21C651E98DF25)) % np.uint64(64 * PARITY_WORDS)
    found = np.zeros((len(sets.first) - 1) * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(found, row * PARITY_WORDS + (bit // np.uint64(64)).astype(np.int64), np.uint64(1) << (bit % np.uint64(64)))
    return found.view(np.int64)


def rare_shingles(sets: Words, percent: int, often: list[np.ndarray]) -> Words:
    """The rarest shingles of every set, of which any two sets that overlap by ``percent`` of their union share at least one.

    ``often`` holds filters of the shingles found in several sets, in more, and so on. The order they give is the
    same for all sets, and a set must share all its shingles but a few. So the first one it shares is among those few and the next.
    Shingles that no other set has take up places there but are left out.
    """
    n = np.diff(sets.first)
    row = np.repeat(np.arange(len(n)), n)
    found = [may_hold(table, sets.hashes) for table in often]
    level = np.where(found[0], 1 + sum(found[1:]), 0)
    order = np.lexsort((sets.hashes, level, row))
    place = np.arange(len(order)) - np.repeat(sets.first[:-1], n)
    first = order[(place <= (n * (100 - percent) // 100)[row]) & found[0][order]]
    return Words(sets.hashes[first], np.searchsorted(row[first], np.arange(len(n) + 1)))


def _spare_parts(differ: int, least: int) -> int:
    """Parts beyond ``differ + 1``, so that sets of ``least`` shingles or more rarely have more empty parts than these."""
    spare = 2
    for _ in range(8):
        parts = differ + 1 + spare
        empty = parts * np.exp(-least / parts)
        spare = int(2 + empty + 2 * np.sqrt(empty))
    # When two sets can differ in most shingles, some parts are always empty.
    return spare if spare <= differ + 2 else 2


def part_keys(sets: Words, percent: int) -> Words:
    """Keys of which any two different sets that overlap by ``percent`` of their union share at least one.

    A hash deals each set's shingles to parts. If there are more parts than shingles in which two such sets
    can differ, one part is the same in both. Their number follows from the smaller set's size, in bands of sizes;
    a set has keys for every band in which its smaller partners can be. Empty parts say nothing about a text, so there are
    spare parts, and only a set with more empty parts than those has keys for them.
    """
    n = np.diff(sets.first)
    # The last bound lies above the largest set. Batches share the series as far as it goes, and so the bands' numbers.
    powers = int(np.log(n.max(initial=1)) / np.log(BAND)) + 3
    bounds = np.unique(np.ceil(BAND ** np.arange(powers)).astype(np.int64))
    own, least = (np.searchsorted(bounds, x, side="right") - 1 for x in (n, -(-n * percent // 100)))
    spread = mix(sets.hashes ^ np.uint64(0x2545F4914F6CDD1D))
    rows, keys = [], []
    for band in range(max(least.min(initial=0), 0), own.max(initial=-1) + 1):
        differ = int((bounds[band + 1] - 1) * (100 - percent) // percent)
        taken = np.flatnonzero((least <= band) & (band <= own) & (n > 0))
        if not differ or not len(taken):
            continue  # sets this small are equal or too different
        spare = _spare_parts(differ, int(bounds[band]))
        parts = differ + 1 + spare
        sizes = n[taken]
        at = np.arange(sizes.sum()) + np.repeat(sets.first[taken] - np.cumsum(sizes) + sizes, sizes)
        place = np.repeat(np.arange(len(taken)) * parts, sizes) + (spread[at] % np.uint64(parts)).astype(np.int64)
        total = np.zeros(len(taken) * parts, np.uint64)
        np.add.at(total, place, spread[at])
        empty = (np.bincount(place, minlength=len(total)) == 0).reshape(-1, parts)
        used = np.flatnonzero(~empty | (empty.sum(axis=1) > spare)[:, None])
        keys.append(mix(total[used] ^ mix((used % parts + (band << 32)).astype(np.uint64))))
        rows.append(taken[used // parts])
    if not rows:
        return Words(np.empty(0, np.uint64), np.zeros(len(n) + 1, np.int64))
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.argsort(row, kind="stable")
    return Words(key[order], np.searchsorted(row[order], np.arange(len(n) + 1)))
