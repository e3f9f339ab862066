"""Quality rules that reject short texts and texts that repeat themselves.

Plain counts catch texts with too few words or too many repeated word triples. The suffix
array of a text then gives its maximal repeated strings, whatever their length or place, and
two limits apply: the share of the text that their union covers, and the longest repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponorm.llm.bytetext import joined_hashes, mix, repeated_places, stretches, utf8_column, word_bounds, word_hashes
from toponorm.llm.suffixes import longest_repeats
from toponorm.session import ship_package

LEAST_REPEAT = 60
MAX_COVERED = 0.3
MAX_REPEAT = 1000
MIN_WORDS = 50
MAX_REPEATED_WORDS = 50
TEXTS_PER_STRETCH = 2000

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "repeated_bytes",
           "longest_repeat"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
# Bytes that begin a character other than ASCII white space.
_LETTER = np.ones(256, bool)
_LETTER[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    edges = edges.tolist()
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(edges, edges[1:])], np.int64)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_triples(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which words stand in a run of three words that its text has twice or more."""
    covered = np.zeros(len(words), bool)
    triples = joined_hashes(words, 3)
    if not len(triples):
        return covered
    owner = np.searchsorted(edges, np.arange(len(triples)), side="right")
    whole = np.arange(len(triples)) + 3 <= edges[np.minimum(owner, len(edges) - 1)]
    triples = np.where(whole, mix(triples + owner.astype(np.uint64)), np.uint64(0))
    maybe = repeated_places(triples)
    maybe = maybe[whole[maybe]]
    _, group, size = np.unique(triples[maybe], return_inverse=True, return_counts=True)
    hit = maybe[size[group] > 1]
    for place in range(3):
        covered[hit + place] = True
    return covered


def text_counts(data: np.ndarray, bounds: np.ndarray, least: int) -> list[np.ndarray]:
    """The measures of ``_COUNTS`` for each text of a stretch that starts at byte 0."""
    starts, ends = word_bounds(data, bounds)
    edges = np.searchsorted(starts, bounds)
    raw = data.tobytes()
    lines = [_repeated_lines(raw[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
    words = word_hashes(data, starts, ends, lower=False)
    at, lengths = longest_repeats(data, bounds, least)
    covered = np.zeros(len(data), bool)
    if len(at):
        reach = np.zeros(len(data), np.int64)
        np.maximum.at(reach, at, at + lengths)
        covered = np.maximum.accumulate(reach) > np.arange(len(data))
    longest = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(longest, np.searchsorted(bounds, at, side="right") - 1, lengths)
    return [np.diff(edges), _per_text(_LETTER[data], bounds), _per_text(_SYMBOL[data], bounds), np.array(lines, np.int64),
            _per_text(_in_repeated_triples(words, edges), edges), np.diff(bounds), _per_text(covered, bounds), longest]


def _measured(least: int, carry: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            rows = pa.RecordBatch.from_arrays(row.flatten(), names=[f.name for f in row.type])
            data, bounds = utf8_column(rows)
            parts = []
            for first, last in stretches(bounds):
                for low in range(first, last, TEXTS_PER_STRETCH):
                    own = bounds[low:min(low + TEXTS_PER_STRETCH, last) + 1]
                    parts.append(text_counts(data[own[0]:own[-1]], own - own[0], least))
            counts = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)]
            carried = rows.select(carry)
            yield pa.RecordBatch.from_arrays(
                [pa.StructArray.from_arrays(carried.columns, fields=list(carried.schema)),
                 pa.StructArray.from_arrays(counts, names=_COUNTS)], names=["row", "counts"])
    return run


def judge_repetition(docs: DataFrame, carry: list[str] | None = None, least_repeat: int = LEAST_REPEAT,
                     max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Measure each text and decide whether it stays.

    Returns ``row`` (the given row, or its ``carry`` columns), ``counts`` and the verdict:
    ``base_failed`` (under 50 words, or over half of the words in repeated word triples) and
    ``kept`` (not failed, repeats of ``least_repeat`` bytes or more cover at most
    ``max_covered`` of the text's bytes, and the longest is at most ``max_repeat`` bytes).

    A null or empty text has counts of 0 and is not kept. Every row gives one row, repeated
    ones too; other columns may have any name. Nothing is shuffled. Memory follows the
    longest text.
    """
    ship_package(docs.sparkSession)
    carry = docs.columns if carry is None else carry
    needed = docs.select(F.struct(*dict.fromkeys([*carry, "text"])).alias("row"))
    kept_type = docs.select(F.struct(*carry).alias("row")).schema
    measures = ", ".join(f"{name}: long" for name in _COUNTS)
    out = needed.mapInArrow(_measured(least_repeat, carry),
                            f"row {kept_type['row'].dataType.simpleString()}, counts struct<{measures}>")
    failed = ((F.col("counts.n_words") < MIN_WORDS)
              | (100 * F.col("counts.n_repeat_words") > MAX_REPEATED_WORDS * F.col("counts.n_words")))
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("counts.repeated_bytes") <= F.lit(max_covered) * F.col("counts.n_bytes"))
        & (F.col("counts.longest_repeat") <= max_repeat))
