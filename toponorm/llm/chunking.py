"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash of the last 16
bytes is small. An insertion so moves only the cuts next to it, and a passage shared by two
texts falls into the same chunks in both, wherever it stands.

The chunks are short, so that a passage of 150 bytes holds several, and a single one says
little: in a large corpus most phrases of a few words stand somewhere earlier. The unit that is
compared is therefore a *stretch*: chunks that follow one another, from a cut with an especially
small hash up to the first cut at 100 bytes or more. A stretch whose digest starts earlier in the
corpus (smaller ``doc_id``, or earlier in the same text) is a repeat as a whole, never one put
together from several texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponorm.llm.bytetext import mix, stretches, utf8_column, word_hashes
from toponorm.llm.spans import without_spans
from toponorm.llm.worktables import WorkTables

MEAN_CHUNK = 8
MEAN_STEP = 24
LEAST_STRETCH = 100
ROLL = 16
LAST_ID = np.iinfo(np.int64).max

STRETCHES = "row_key long, doc_id long, start int, length int, digest long"

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
_FACTOR = 0x9E3779B97F4A7C15


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the (up to) 16 bytes that end at each position: each byte shifts the
    hash by one bit and adds its random number. Computed by doubling the reach."""
    hashes = _GEAR[data]
    reach = 1
    while reach < ROLL and reach < len(data):
        longer = hashes.copy()
        longer[reach:] += hashes[:-reach] << np.uint16(reach)
        hashes, reach = longer, 2 * reach
    return hashes


def chunk_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the chunks of the texts at ``bounds``, and which of them begin a stretch:
    one in three and each text's first. Cuts fall between characters, and none within the first 16
    bytes of a text, where the hash still reaches beyond it."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashes = gear_hashes(data)
    cut = hashes < np.uint16((1 << 16) // MEAN_CHUNK)
    cut[:-1] &= (data[1:] & 0xC0) != 0x80
    starts = bounds[:-1][np.diff(bounds) > 0]
    for start in starts.tolist():
        cut[start:start + ROLL - 1] = False
    cut[bounds[1:][np.diff(bounds) > 0] - 1] = True
    ends = np.flatnonzero(cut) + 1
    begins = np.concatenate(([0], ends[:-1]))
    leads = hashes[begins - 1] < np.uint16((1 << 16) // MEAN_STEP)
    leads[np.searchsorted(begins, starts)] = True
    return begins, ends, leads


def chunk_stretches(data: np.ndarray, bounds: np.ndarray, least: int = LEAST_STRETCH) -> tuple[np.ndarray, ...]:
    """The stretches of the texts at ``bounds``: the text's number, start, end and digest. It ends at the
    first cut that is ``least`` bytes or more from its start; texts do not run into each other.

    A digest is a polynomial in the hashes of the chunks, taken from sums over all of them, so
    overlapping stretches cost no more than the chunks."""
    starts, ends, leads = chunk_bounds(data, bounds)
    text = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(ends, starts + least)
    first = np.flatnonzero(leads & (starts + least <= bounds[text + 1]))
    last = last[first]
    powers = np.full(len(starts) + 1, _FACTOR, np.uint64)
    inverse = np.full(len(starts) + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.zeros(len(starts) + 1, np.uint64)
    np.cumsum(word_hashes(data, starts, ends, lower=False) * np.multiply.accumulate(powers)[:-1], out=sums[1:])
    digests = mix((sums[last + 1] - sums[first]) * np.multiply.accumulate(inverse)[first])
    return text[first], starts[first], ends[last], digests.view(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = utf8_column(batch)
        keys, ids = batch.column("row_key").to_numpy(), batch.column("place").to_numpy()
        for first, last in stretches(bounds):
            part, own = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
            text, starts, stops, digests = chunk_stretches(part, own)
            places = [pa.array(x.astype(np.int32)) for x in (starts - own[text], stops - starts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first + text]), pa.array(ids[first + text]), *places, pa.array(digests)],
                names=["row_key", "doc_id", "start", "length", "digest"])


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Each document's text without passages that start earlier in the corpus.

    What is removed consists of stretches of 100 bytes or more that each stand earlier as a whole. A
    repeated passage keeps the bytes before its first cut and after its last, about 40 and 30; one
    of under some 150 bytes may have too few cuts and stay. Returns ``doc_id``,
    ``kept`` (the remaining UTF-8 bytes, cut between characters) and ``removed`` (the runs taken
    out, as byte positions).

    One row comes back for each row given. A null or empty text has nothing removed. A null id
    counts as the largest. A row given twice counts as one document. Only ``doc_id`` and
    ``text`` are read.
    """
    tables = WorkTables(docs.sparkSession, "chunks")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = tables.keep("stretches", source.withColumn("place", F.coalesce("doc_id", F.lit(LAST_ID)))
                        .mapInArrow(_stretches, STRETCHES))
    # Counts are nearly all 1, so this shuffle is hardly more than the digests. A row given twice
    # passes here, and has no later place than its own below.
    several = found.groupBy("digest").count().where("count > 1").select("digest")
    repeated = tables.keep("repeated", found.join(several, "digest"))
    where = F.struct("doc_id", "start")
    firsts = repeated.groupBy("digest").agg(F.min(where).alias("first"))
    repeats = tables.keep("repeats", repeated.join(firsts, "digest").where(where > F.col("first"))
                          .select("row_key", F.col("start").cast("long").alias("start"),
                                  (F.col("start") + F.col("length")).cast("long").alias("stop")))
    tables.drop("stretches", "repeated")
    return without_spans(source, repeats)
