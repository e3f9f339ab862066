"""Packing of tokenized documents into training sequences of fixed length.

Only documents longer than a sequence are cut. The pieces are then packed whole by the
sum-of-squares rule: each goes where the squares of the numbers of open sequences, counted by
free space, add up to least. That keeps free spaces varied, so that later pieces fit exactly.

The rule meets its pieces in random order, dealt evenly over tasks by a hash. A task packs
tens of thousands of pieces, of which its last open sequences waste well under one percent.
"""

from __future__ import annotations

import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponorm.llm.wordtokens import WordTokens
from toponorm.llm.worktables import WorkTables

CAPACITY = 4096
END_ID = 1
PIECES_PER_TASK = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

_loaded: dict[str, WordTokens] = {}


class SumOfSquares:
    """Packs sizes one by one into bins of ``capacity``."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, np.int64)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def place(self, size: int) -> tuple[int, int]:
        """The bin for a piece of ``size`` and its place there."""
        gaps, rest = self.open[size:self.capacity], self.open[:self.capacity - size]
        best = self.capacity
        if len(gaps):
            # How the sum changes when a bin's gap shrinks by the size; a full bin leaves it.
            change = 2 * (rest - gaps) + 2
            change[0] = 1 - 2 * gaps[0]
            change[gaps == 0] = np.iinfo(np.int64).max
            at = int(np.argmin(change))
            if gaps[at] and change[at] <= 2 * self.open[self.capacity - size] + 1:
                best = size + at
        if best == self.capacity:
            number, self.count = self.count, self.count + 1
        else:
            number = self.bins[best].pop()
            self.open[best] -= 1
        left = best - size
        if left:
            self.bins[left].append(number)
            self.open[left] += 1
        return number, self.capacity - best


def _cut(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _loaded:
            _loaded[path] = WordTokens(path)
        tokens, end = _loaded[path], array("I", [END_ID]).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = (tokens.encode(text.as_buffer().to_pybytes()) if text.is_valid else b"") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    if sys.byteorder == "big":
                        swapped = array("I", part)
                        swapped.byteswap()
                        part = swapped.tobytes()
                    rows.append((doc, piece, start, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _pack(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = SumOfSquares(capacity), TaskContext.get().partitionId() << 32
        for batch in batches:
            places = [packer.place(size) for size in batch.column("length").to_pylist()]
            numbers = np.array(places, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(numbers[:, 0] + first), pa.array(np.ascontiguousarray(numbers[:, 1]))],
                names=[*batch.schema.names, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of the documents and their places in sequences of ``capacity`` tokens.

    ``vocabulary`` is the path of a ``tokenizers`` file with word ends, readable by the
    executors. A document is its text's ids and one end id. Returns for each piece ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place in the
    sequence, without gaps from 0).

    A null or empty text is its end id alone. Repeated rows are packed each; a null id is
    carried along. Only ``doc_id`` and ``text`` are read.
    """
    tables = WorkTables(docs.sparkSession, "packing")
    pieces = tables.keep("pieces", docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(_cut(vocabulary, capacity), PIECES))
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    mixed = pieces.withColumn("turn", F.xxhash64("doc_id", "piece", "ids_crc32"))
    return (mixed.repartition(tasks, "turn").sortWithinPartitions("turn", "doc_id", "piece").drop("turn")
            .mapInArrow(_pack(capacity), f"{PIECES}, sequence_id long, offset long"))
