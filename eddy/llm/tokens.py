"""Token ids of texts by byte-level BPE, from a tokenizer's JSON file.

The split pattern never lets a token reach across the boundary between a word and the white
space behind it. Texts are therefore cut there, each distinct piece is encoded once per
worker, and a text's ids are gathered from its pieces.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eddy.llm.words import WHITE_SPACE, hash_runs, utf8

#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class PieceEncoder:
    """Encodes texts piece by piece. A piece is recognised by a 64-bit hash of its bytes.

    Tokens that the file adds to the vocabulary, such as an end of text, stay whole where a text holds them. They have no white space.
    """

    def __init__(self, tokenizer: bytes) -> None:
        self._bpe = Tokenizer.from_buffer(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[int, int] = {}
        self._ids, self._first = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text's ids start and end."""
        if len(self._number) > REMEMBERED:
            self._forget()
        data, bounds = utf8(texts)
        starts = _cuts(data, bounds)
        ends = np.append(starts[1:], len(data))
        distinct, at, which = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
        hashes = distinct.tolist()
        new = [k for k, h in enumerate(hashes) if h not in self._number]
        if new:
            raw = data.tobytes()
            encoded = [self._bpe.encode(raw[starts[i]:ends[i]].decode(), add_special_tokens=False).ids for i in at[new].tolist()]
            self._number.update(zip((hashes[k] for k in new), range(len(self._number), len(self._number) + len(new)), strict=True))
            self._ids = np.concatenate([self._ids, np.array([i for ids in encoded for i in ids], np.uint32)])
            self._first = np.concatenate([self._first, self._first[-1] + np.cumsum([len(ids) for ids in encoded])])
        number = np.fromiter(map(self._number.__getitem__, hashes), np.int64, len(hashes))[which]
        sizes = self._first[number + 1] - self._first[number]
        done = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.arange(done[-1]) + np.repeat(self._first[number] - done[:-1], sizes)]
        text_ends = done[np.searchsorted(starts, bounds)]
        return np.insert(ids, text_ends[1:], np.uint32(end_id)), text_ends + np.arange(len(text_ends))


def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start: at every text's start, and where white space follows a word."""
    white = WHITE_SPACE[data]
    cuts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    # White space outside ASCII joins the white space behind it, so there is no cut between them.
    before, last = data[np.maximum(cuts - 2, 0)], data[cuts - 1]
    wide = (((before == 0xC2) & ((last == 0x85) | (last == 0xA0)))
            | ((before == 0x80) & ((last <= 0x8A) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF)))
            | ((before == 0x81) & (last == 0x9F)) | ((before == 0x9A) & (last == 0x80)))
    starts = np.zeros(len(data) + 1, bool)
    starts[cuts[~wide]] = starts[bounds] = True
    return np.flatnonzero(starts[:-1])


@lru_cache(maxsize=2)
def piece_encoder(tokenizer: bytes) -> PieceEncoder:
    """The worker's encoder for this tokenizer."""
    return PieceEncoder(tokenizer)
