"""Packing: tokenized documents laid into training sequences of several context sizes.

A document longer than the largest context first fills whole sequences of its own. What
remains of it, and every shorter document, is routed to the smallest context that
holds it. The contexts are packed from the largest down: the longest text opens a sequence, and
ever shorter ones fill its gap. Only when none fits is one cut, so every sequence is exactly
full and at most one cut is made in each. The sequences are then dealt to steps, context by
context, so that steps carry nearly the same number of tokens and the same mix of contexts.

Every task packs the documents of its partition in turns of about ``TURN_TOKENS`` tokens, in
their order, so the order of the input survives between turns and no text is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from eddy.llm.tokens import piece_encoder
from eddy.llm.words import slices
from eddy.sources import read_table

CONTEXTS = (2048, 1024, 512, 256)
TURN_TOKENS = 1 << 21
STEP_TOKENS = 1 << 16
END_ID = 1

PIECES = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
          "sequence_id": pa.int64(), "offset": pa.int64(), "context": pa.int64(), "step": pa.int64()}


class Piece(NamedTuple):
    """A run of one document's ids; ``start`` counts its ids before the run."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


class Pool:
    """Pieces waiting to be packed, by length."""

    def __init__(self, longest: int) -> None:
        self._by_length: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self._lengths = 0  # bit n is set while a piece of length n waits
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        n = len(piece.ids)
        self._by_length[n].append(piece)
        self._lengths |= 1 << n
        self.tokens += n

    def longest(self, most: int) -> int:
        """The length of the longest piece of up to ``most`` ids, 0 if there is none."""
        return max((self._lengths & ((2 << most) - 1)).bit_length() - 1, 0)

    def take(self, n: int) -> Piece:
        piece = self._by_length[n].pop()
        if not self._by_length[n]:
            self._lengths ^= 1 << n
        self.tokens -= n
        return piece

    def fill(self, size: int) -> list[Piece]:
        """Pieces of exactly ``size`` ids together, the last one cut if need be."""
        sequence, gap = [], size
        while gap:
            if n := self.longest(gap):
                sequence.append(self.take(n))
                gap -= n
            else:
                whole = self.take(self.longest(len(self._by_length) - 1))
                sequence.append(whole._replace(ids=whole.ids[:gap]))
                self.add(whole._replace(start=whole.start + gap, ids=whole.ids[gap:]))
                gap = 0
        return sequence


def _pack_turn(pool: Pool, contexts: tuple[int, ...]) -> list[tuple[int, list[Piece]]]:
    """Full sequences with their context; less than the smallest context stays in the pool."""
    packed = []
    for context, shorter in zip(contexts, (*contexts[1:], 0), strict=True):
        while pool.tokens >= context and pool.longest(context) > shorter:
            packed.append((context, pool.fill(context)))
    for context in contexts:
        while pool.tokens >= context:
            packed.append((context, pool.fill(context)))
    return packed


def pack(docs: DataFrame, tokenizer_path: str, contexts: tuple[int, ...] = CONTEXTS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document (doc_id, text): where its ids lie in the document and in a sequence.

    A document's ids are those of its text and ``end_id``; a null text is empty. Every id lies in
    exactly one piece. ``contexts`` are powers of two in falling order. Sequences are full, but for one per
    partition at most, which is shorter than the smallest context and is to be padded.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, largest = piece_encoder(tokenizer), contexts[0]
        pool, turn = Pool(largest), []
        # Ids are unique and rise within a partition; the partition's number makes them so across all.
        base = TaskContext.get().partitionId() << 33
        sequences = steps = 0

        def rows(packed: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal sequences, steps
            packed.sort(key=lambda x: -x[0])
            n_steps = max(1, round(sum(size for size, _ in packed) / STEP_TOKENS))
            columns: dict[str, list] = {name: [] for name in PIECES}
            for k, (context, sequence) in enumerate(packed):
                offset = 0
                for piece in sequence:
                    n = len(piece.ids)
                    for name, value in zip(PIECES, (piece.doc_id, piece.start, n, zlib.crc32(piece.ids.astype("<u4").tobytes()),
                                                    piece.doc_tokens, base + sequences + k, offset, context,
                                                    base + steps + k % n_steps), strict=True):
                        columns[name].append(value)
                    offset += n
            sequences, steps = sequences + len(packed), steps + n_steps
            return pa.RecordBatch.from_arrays([pa.array(columns[n], kind) for n, kind in PIECES.items()], list(PIECES))

        waiting = 0
        for doc_ids, texts in chain.from_iterable(_parts(batch) for batch in batches):
            ids, ends = encoder.encode(texts, end_id)
            for doc_id, a, b in zip(doc_ids.to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                whole = b - a - (b - a) % largest
                for start in range(0, whole, largest):
                    turn.append((largest, [Piece(doc_id, b - a, start, ids[a + start:a + start + largest])]))
                if b - a > whole:
                    # A copy, so that the other texts' ids can be freed.
                    pool.add(Piece(doc_id, b - a, whole, ids[a + whole:b].copy()))
                waiting += b - a
                if waiting >= TURN_TOKENS:
                    yield rows(turn + _pack_turn(pool, contexts))
                    waiting, turn = 0, []
        turn += _pack_turn(pool, contexts)
        if pool.tokens:
            turn.append((contexts[-1], pool.fill(pool.tokens)))
        if turn:
            yield rows(turn)

    schema = ", ".join(f"{name} long" for name in PIECES)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    done = 0
    for texts in slices(batch["text"]):
        yield batch["doc_id"].slice(done, len(texts)), texts
        done += len(texts)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), default_tokenizer())
