"""Removal of long repeated byte strings with a family of suffix arrays.

Each byte covered by a string of ``length`` bytes that also starts earlier in the corpus
(in a document with a smaller id, or earlier in the same document) is removed.

How the corpus meets itself without comparing everything with everything:

1. Every window of ``length`` bytes has an *anchor*, its 32-byte piece of least hash, the
   leftmost of equals. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so about 3 in 100 positions are anchors. Only their hashes are shuffled,
   and only anchors that occur twice or more go on.
2. The windows of those anchors go to the anchor's partition as short passages in document
   order. Equal passages within a batch are settled on the spot, so a passage shared by a
   third of all documents reaches its partition once a batch, not once a document.
3. A partition keeps a logarithmic family of suffix arrays (``SuffixLevels``): a new batch
   gets its own array of suffixes, cut at ``length`` bytes, is scanned against the existing
   levels for matches, and levels of like size merge.

The number of partitions follows the number of windows, so the arrays of a task stay of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toponorm.llm.bytetext import STRETCH_BYTES, gram_hashes, utf8_column
from toponorm.llm.spans import without_spans
from toponorm.llm.worktables import WorkTables

GRAM_POWER = 5
GRAM = 1 << GRAM_POWER
WINDOWS_PER_TASK = 500_000
LAST_ID = np.iinfo(np.int64).max

ANCHORS = "row_key long, doc_id long, anchor long, spread int, repeated boolean"
PASSAGES = "row_key long, doc_id long, start long, stop long, anchor long, passage binary"
SPANS = "row_key long, doc_id long, start long, stop long"


class SuffixLevels:
    """Suffix arrays of geometrically growing size over what has been added so far.

    A level holds distinct suffixes, cut at ``length`` bytes, in suffix order.
    """

    def __init__(self, length: int):
        self.kind = f"S{length}"
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Add suffixes in corpus order; tell which of them were there before."""
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        first = np.ones(len(ranked), bool)
        first[1:] = ranked[1:] != ranked[:-1]
        seen = ~first
        distinct = ranked[first]
        known = np.zeros(len(distinct), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, distinct), len(level) - 1)
            known |= level[at] == distinct
        seen[first] = known
        self._insert(distinct[~known])
        out = np.empty(len(suffixes), bool)
        out[order] = seen
        return out

    def _insert(self, level: np.ndarray) -> None:
        while self.levels and len(self.levels[-1]) <= len(level):
            # A stable sort merges two sorted stretches in one pass.
            level = np.sort(np.concatenate((self.levels.pop(), level)), kind="stable")
        if len(level):
            self.levels.append(level)


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least key of each run of ``width`` keys."""
    out, covered, least, size = None, 0, keys, 1
    count = len(keys) - width + 1
    while True:
        if width & size:
            part = least[covered:covered + count]
            out = part if out is None else np.minimum(out, part)
            covered += size
        if 2 * size > width:
            return out
        least = np.minimum(least[:-size], least[size:])
        size *= 2


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows with one anchor: arrays of the text's number, the first
    and the last window start, and the anchor's hash. Goes through the bytes in stretches
    that overlap by a window, so texts of any length need little memory."""
    places = np.uint64((1 << 20) - 1)
    step = STRETCH_BYTES
    for begin in range(0, len(data) - length + 1, step):
        part = data[begin:begin + step + length - 1]
        hashes = gram_hashes(part, GRAM_POWER)
        keys = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_least(keys, length - GRAM + 1) & places).astype(np.int64)
        valid = np.ones(len(anchors), bool)
        inner = bounds[np.searchsorted(bounds, begin, side="right"):
                       np.searchsorted(bounds, begin + len(part), side="left")] - begin
        for end in np.unique(inner).tolist():
            valid[max(0, end - length + 1):end] = False
        new = valid.copy()
        new[1:] &= (anchors[1:] != anchors[:-1]) | ~valid[:-1]
        last = valid.copy()
        last[:-1] &= (anchors[1:] != anchors[:-1]) | ~valid[1:]
        firsts, lasts = np.flatnonzero(new), np.flatnonzero(last)
        text = np.searchsorted(bounds, firsts + begin, side="right") - 1
        yield text, firsts + begin, lasts + begin, hashes[anchors[firsts]].view(np.int64)


def _ids(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).fill_null(LAST_ID).to_numpy(zero_copy_only=False).astype(np.int64)


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_column(batch)
            found = list(anchored_runs(data, bounds, length))
            if not found:
                continue
            text = np.concatenate([x[0] for x in found])
            anchor = np.concatenate([x[3] for x in found])
            order = np.argsort(anchor, kind="stable")
            text, anchor = text[order], anchor[order]
            first = np.ones(len(anchor), bool)
            first[1:] = anchor[1:] != anchor[:-1]
            repeated = ~first
            repeated[:-1] |= ~first[1:]
            keys, ids = _ids(batch, "row_key")[text], _ids(batch, "doc_id")[text]
            # The first of equal anchors stands for the batch; the others are known to repeat
            # and may go anywhere.
            spread = np.where(first, 0, 1 + (keys & 0xFFFF)).astype(np.int32)
            for at in range(0, len(anchor), 100_000):
                to = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[to]) for x in (keys, ids, anchor, spread, repeated)],
                    names=["row_key", "doc_id", "anchor", "spread", "repeated"])
    return run


def _cut_passages(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_column(batch)
            keys, ids = _ids(batch, "row_key"), _ids(batch, "doc_id")
            asked = np.unique(batch.column("anchors").flatten().to_numpy(zero_copy_only=False))
            earliest: dict[bytes, tuple] = {}
            known: list[tuple] = []
            raw = data.tobytes()
            for text, first, last, anchor in anchored_runs(data, bounds, length):
                at = np.minimum(np.searchsorted(asked, anchor), len(asked) - 1)
                hit = asked[at] == anchor
                text, first, last, anchor = text[hit], first[hit], last[hit], anchor[hit]
                heads = first - bounds[text]
                for key, doc, head, low, high, mark in zip(keys[text].tolist(), ids[text].tolist(), heads.tolist(),
                                                           first.tolist(), last.tolist(), anchor.tolist()):
                    passage = raw[low:high + length]
                    new = (doc, head, key, mark)
                    old = earliest.setdefault(passage, new)
                    if old is new:
                        continue
                    if new < old:
                        earliest[passage] = new
                        new, old = old, new
                    if new[:2] != old[:2]:
                        known.append((new[2], new[0], new[1], new[1] + len(passage)))
            yield from _passage_batches(earliest, known)
    return run


def _passage_batches(earliest: dict[bytes, tuple], known: list[tuple]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("row_key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()),
                        ("anchor", pa.int64()), ("passage", pa.binary())])
    if known:
        columns = [pa.array(x, pa.int64()) for x in zip(*known)]
        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(known), pa.int64()), pa.nulls(len(known), pa.binary())],
                                         schema=schema)
    if earliest:
        docs, heads, keys, marks = zip(*earliest.values())
        texts = list(earliest)
        stops = [head + len(text) for head, text in zip(heads, texts)]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(docs, pa.int64()),
                                          pa.array(heads, pa.int64()), pa.array(stops, pa.int64()),
                                          pa.array(marks, pa.int64()), pa.array(texts, pa.binary())], schema=schema)


def _scan_levels(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixLevels(length)
        last = None
        for batch in batches:
            # A row given twice has its passages twice, one after the other; one is enough.
            places = np.stack((_ids(batch, "row_key"), _ids(batch, "start")))
            new = np.ones(batch.num_rows, bool)
            new[1:] = (places[:, 1:] != places[:, :-1]).any(axis=0)
            new[:1] = last is None or (places[:, :1] != last).any()
            last = places[:, -1:]
            if not new.all():
                batch = batch.filter(pa.array(new))
            data, bounds = utf8_column(batch, "passage")
            if len(data) < length:
                continue
            counts = np.diff(bounds) - length + 1
            heads = np.concatenate(([0], np.cumsum(counts)[:-1]))
            within = np.arange(int(counts.sum())) - np.repeat(heads, counts)
            starts = np.repeat(bounds[:-1], counts) + within
            windows = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
            seen = family.add(np.ascontiguousarray(windows).view(family.kind).ravel())
            begins, ends = seen.copy(), seen.copy()
            begins[1:] &= ~seen[:-1] | (within[1:] == 0)
            ends[:-1] &= ~seen[1:] | (within[1:] == 0)
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
            row = np.searchsorted(heads, begins, side="right") - 1
            start = _ids(batch, "start")[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (_ids(batch, "row_key")[row], _ids(batch, "doc_id")[row], start + within[begins],
                                       start + within[ends] + length)],
                names=["row_key", "doc_id", "start", "stop"])
    return run


def remove_long_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each document's text without the bytes of strings that start earlier in the corpus.

    Returns ``doc_id``, ``kept`` (the remaining UTF-8 bytes; a cut may fall inside a
    character) and ``removed`` (the maximal removed runs as byte positions in the text).
    Strings are judged on the texts as given, not on what is left of them.

    One row comes back for each row given. A null text counts as empty. A null id counts as
    the largest. A row given twice counts as one document; different texts under one id are
    ordered by the place in the text. Only ``doc_id`` and ``text`` are read. ``length`` is at
    least 33 bytes.
    """
    if length <= GRAM:
        raise ValueError(f"length must be above {GRAM}")
    spark = docs.sparkSession
    tables = WorkTables(spark, "long-repeats")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"),
                         F.xxhash64("doc_id", "text").alias("row_key"))
    anchors = source.mapInArrow(_find_anchors(length), ANCHORS)
    shared = Window.partitionBy("anchor", "spread")
    repeated = tables.keep("anchors", anchors.withColumn("others", F.count(F.lit(1)).over(shared))
                           .where("repeated or others > 1").select("row_key", "anchor"))
    wanted = repeated.groupBy("row_key").agg(F.collect_set("anchor").alias("anchors"))
    passages = tables.keep("passages", source.join(wanted, "row_key").mapInArrow(_cut_passages(length), PASSAGES))
    tables.drop("anchors")
    open_ones = passages.where(F.col("passage").isNotNull())
    windows = open_ones.agg(F.sum(F.col("stop") - F.col("start") - F.lit(length - 1))).first()[0] or 0
    found = (open_ones.repartition(max(1, -(-windows // WINDOWS_PER_TASK)), "anchor")
             .sortWithinPartitions("doc_id", "start", "row_key").mapInArrow(_scan_levels(length), SPANS))
    spans = tables.keep("spans", found.unionByName(passages.where(F.col("passage").isNull())
                                                   .select("row_key", "doc_id", "start", "stop")))
    tables.drop("passages")
    return without_spans(source, spans)
