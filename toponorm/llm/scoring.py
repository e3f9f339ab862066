"""Scores of documents under a subword lattice model trained on the corpus.

1. Blocks of documents are cut into words once. A block keeps its texts as numbers into its own
   list of distinct words, so what is shuffled is each distinct word of a block, not each word.
2. Those lists add up to the corpus's word counts, from all training documents.
3. The counts fit the probabilities of an existing vocabulary's pieces, by expectation
   maximisation over all distinct training words. Only sums for each piece reach the driver.
4. Each block meets its words' counts again and scores its documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponorm.llm.lattice import PieceLattice, read_pieces
from toponorm.llm.worktables import WorkTables

BLOCK_BYTES = 24_000_000
ROUNDS = 2
LEAST_COUNT = 0.1
# No word is empty, so the empty one stands for the end of a document.
END = b""

# A block's first row, at place -1, has its documents in place of a word.
_BLOCK = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("word", pa.binary()), ("trained", pa.int64())])
BLOCKS = "block long, place int, word binary, trained long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


class _Block:
    def __init__(self):
        self.index: dict[bytes, int] = {END: 0}
        self.ids, self.held, self.sizes, self.parts, self.bytes = [], [], [], [], 0

    def add(self, doc_id, held_out: bool, text: bytes) -> None:
        index = self.index
        numbers = [index.setdefault(word, len(index)) for word in text.lower().split()]
        numbers.append(0)
        self.ids.append(doc_id)
        self.held.append(held_out)
        self.sizes.append(len(numbers))
        self.parts.append(np.array(numbers, np.int32))
        self.bytes += len(text)

    def batches(self, block: int) -> Iterator[pa.RecordBatch]:
        words = np.concatenate(self.parts)
        training = np.repeat(~np.array(self.held), self.sizes)
        trained = np.bincount(words[training], minlength=len(self.index))
        one = [[block], [-1], [pickle.dumps((self.ids, self.held, self.sizes, words))], [0]]
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(one, _BLOCK)], schema=_BLOCK)
        texts = list(self.index)
        for at in range(0, len(texts), 50_000):
            part = texts[at:at + 50_000]
            columns = [np.full(len(part), block), np.arange(at, at + len(part), dtype=np.int32), part,
                       trained[at:at + 50_000]]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, _BLOCK)], schema=_BLOCK)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, block = TaskContext.get().partitionId() << 32, _Block()
    for batch in batches:
        for doc, held, text in zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(),
                                   batch.column("text")):
            block.add(doc, held, text.as_buffer().to_pybytes() if text.is_valid else b"")
            if block.bytes > BLOCK_BYTES:
                yield from block.batches(number)
                number, block = number + 1, _Block()
    if block.ids:
        yield from block.batches(number)


def _expected(pieces: list[bytes], logs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = PieceLattice(pieces), np.zeros(len(pieces))
        for batch in batches:
            total += lattice.expected_counts(batch.column("word").to_pylist(), batch.column("count").to_numpy(), logs)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "expected"])
    return run


def train_pieces(counts: DataFrame, vocabulary: str) -> tuple[list[bytes], np.ndarray, float]:
    """Log probabilities of the vocabulary's pieces, and of the end, that fit the words of
    ``counts`` (``word``, ``count``; the empty word counts document ends)."""
    pieces, starting = read_pieces(vocabulary)
    logs = np.log(starting)
    ends = float((counts.where(F.length("word") == 0).agg(F.sum("count")).first()[0]) or 0) + LEAST_COUNT
    for _ in range(ROUNDS):
        sums = (counts.where(F.length("word") > 0).mapInArrow(_expected(pieces, logs), "piece long, expected double")
                .groupBy("piece").agg(F.sum("expected").alias("expected")).toPandas())
        expected = np.full(len(pieces), LEAST_COUNT)
        expected[sums["piece"].to_numpy(np.int64)] += sums["expected"].to_numpy()
        total = expected.sum() + ends
        logs = np.log(expected / total)
    return pieces, logs, float(np.log(ends / total))


def _scores(pieces: list[bytes], logs: np.ndarray, end: float, tokens: int, distinct: int):
    def scored(head: bytes, words: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
        likely = lattice_of().log_probabilities(words[1:], logs) / np.log(10)
        likely = np.concatenate(([end / np.log(10)], likely))
        base = np.log10(counts + 1) - np.log10(tokens + distinct + 1)
        ids, held_out, sizes, numbers = pickle.loads(head)
        sizes = np.array(sizes)
        heads = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(held_out, pa.bool_()), pa.array(sizes),
             pa.array(np.add.reduceat((counts > 0)[numbers].astype(np.int64), heads)),
             pa.array(np.full(len(sizes), tokens)), pa.array(np.add.reduceat(base[numbers], heads)),
             pa.array(np.add.reduceat(likely[numbers], heads))],
            names=[part.split()[0] for part in SCORES.split(", ")])

    held: list[PieceLattice] = []

    def lattice_of() -> PieceLattice:
        if not held:
            held.append(PieceLattice(pieces))
        return held[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, words, counts = None, [], []
        for batch in batches:
            places = batch.column("place").to_numpy()
            starts = [*np.flatnonzero(places < 0).tolist(), len(places)]
            for low, high in zip([0, *starts], starts):
                if high > low:
                    part = batch.slice(low, high - low)
                    if places[low] < 0:
                        if head is not None:
                            yield scored(head, words, np.concatenate(counts))
                        head, words, counts = part.column("word")[0].as_py(), [], []
                        part = part.slice(1)
                    words += part.column("word").to_pylist()
                    counts.append(part.column("count").to_numpy())
        if head is not None:
            yield scored(head, words, np.concatenate(counts))
    return run


def score_documents(docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """The log10 probability of each text under the lattice model, beside a plain word model.

    Learns from the documents where ``held_out`` is false and scores all. Tokens are the words
    (runs of bytes other than ASCII white space, A-Z taken as a-z) and one end of document.
    ``vocabulary`` is the path of a ``sentencepiece`` model, read on the driver. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (sum of log10((c + 1) / (N + V + 1)) for a token's count c
    among N training tokens, V distinct) and ``score``.

    A null text counts as empty: its end alone is scored. A null ``held_out`` counts as false.
    Repeated rows count and are scored each; a null id is carried along. Other columns are not
    read.
    """
    tables = WorkTables(docs.sparkSession, "scoring")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = tables.keep("blocks", source.mapInArrow(_blocks, BLOCKS))
    lists = blocks.where("place >= 0").select("block", "place", "word", "trained")
    counts = tables.keep("counts", lists.where("trained > 0").groupBy("word").agg(F.sum("trained").alias("count")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    pieces, logs, end = train_pieces(counts, vocabulary)
    known = (lists.withColumn("count", F.sum("trained").over(Window.partitionBy("word")))
             .select("block", "place", "word", "count"))
    whole = known.unionByName(blocks.where("place < 0").withColumnRenamed("trained", "count"))
    return (whole.repartition("block").sortWithinPartitions("block", "place")
            .mapInArrow(_scores(pieces, logs, end, tokens, distinct), SCORES))
