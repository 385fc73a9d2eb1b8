"""Packing tokenized documents into sequences of fixed length.

A document longer than a sequence is cut into full sequences, with a shorter piece
first where its length is no multiple. The pieces are then placed by bounded-space
online best fit: each goes to the fullest open sequence that can still take it. Open
sequences are kept by their free space, and a bit set of the spaces in use finds the
best one with two operations. Their number is fixed; where one more would be needed,
the fullest is closed.

A task wastes at most the space left in its open sequences. ``pack`` places pieces in the
task that encodes them, so token ids are never shuffled and a sequence lies in one file.
``pack_lengths`` needs no ids, so it can deal the lengths to fewer, larger tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import whole_text
from rxledger.llm.tokens import Encoder
from rxledger.sources.storage import materialize

SEQUENCE = 2048
OPEN_SEQUENCES = 4096
PIECES_PER_TASK = 1_000_000


class BestFit:
    """Open sequences by free space; ``place`` returns a sequence number and the offset in it."""

    def __init__(self, capacity: int = SEQUENCE, most_open: int = OPEN_SEQUENCES):
        self.capacity, self.most_open = capacity, most_open
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces, self.n_open, self.n = 0, 0, 0

    def _take(self, space: int) -> int:
        sequence = self.open[space].pop()
        self.n_open -= 1
        if not self.open[space]:
            self.spaces ^= 1 << space
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if length < self.capacity and self.n_open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.n
            self.n += 1
        left = space - length
        if left:
            self.open[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - space


Batches = Iterator[pa.RecordBatch]
PIECE = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
PLACE = "sequence_id long, offset long"


def _cut(batches: Batches, tokenizer_file: str, end_id: int, length: int) -> Batches:
    """Pieces of the texts in (doc_id, text) batches."""
    names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    encoder = Encoder.of(tokenizer_file)
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for doc, text in zip(batch.column(0)[at:at + 500].to_pylist(), batch.column(1)[at:at + 500]):
                ids = np.append(encoder.encode(text.as_py()), end_id).astype(encoder.dtype)
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, n, a, b - a, ids[a:b].tobytes(), zlib.crc32(ids[a:b].astype("<u4").tobytes())))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _place(batches: Batches, capacity: int, most_open: int = OPEN_SEQUENCES) -> Batches:
    """Adds ``sequence_id`` and ``offset`` to batches with a ``length`` of 1 to ``capacity``.

    Every task fills sequences of its own from its rows, in their order. Sequence numbers
    are unique but not dense.
    """
    from pyspark import TaskContext

    first, bins = TaskContext.get().partitionId() << 40, BestFit(capacity, most_open)
    for batch in batches:
        placed = [bins.place(n) for n in batch.column("length").to_pylist()]
        yield pa.record_batch(
            [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
            [*batch.schema.names, "sequence_id", "offset"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), whole_text())


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, length: int = SEQUENCE) -> DataFrame:
    """Every document's token ids with ``end_id`` behind them, in pieces of at most ``length`` tokens.

    Columns: doc_id, piece (from 0), start (tokens before it in its document), length,
    ids (little-endian unsigned integers, of 16 bits if the vocabulary allows and else of 32)
    and ids_crc32, always over 32-bit integers. Null texts count as empty, so they are one
    piece holding the end id.
    """
    return _texts(docs).mapInArrow(lambda batches: _cut(batches, tokenizer_file, end_id, length), PIECE)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 0, length: int = SEQUENCE) -> DataFrame:
    """The packed corpus: every piece with its ids, sequence and offset.

    Repeated documents are packed as often as they occur. Sorting by sequence_id and
    offset within partitions puts the pieces of a sequence together.
    """
    return _texts(docs).mapInArrow(
        lambda batches: _place(_cut(batches, tokenizer_file, end_id, length), length), f"{PIECE}, {PLACE}")


def pack_lengths(docs: DataFrame, tokenizer_file: str, end_id: int = 0, length: int = SEQUENCE) -> DataFrame:
    """Like ``pack`` without the ids: where every piece goes, and the checksum of its ids.

    Pieces are dealt by a hash of their columns to tasks of about PIECES_PER_TASK, in an
    order that is the same on every run over the same rows.
    """
    cut = materialize(pieces(docs, tokenizer_file, end_id, length).drop("ids"), "packing")
    tasks = -(-max(1, cut.count()) // PIECES_PER_TASK)
    order = F.xxhash64(*cut.columns)
    dealt = cut.repartition(tasks, order).sortWithinPartitions(order, *cut.columns)
    return dealt.mapInArrow(lambda batches: _place(batches, length), f"{PIECE.replace('ids binary, ', '')}, {PLACE}")
