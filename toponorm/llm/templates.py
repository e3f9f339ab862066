"""Removal of boilerplate lines that recur across documents, by a tree of line templates.

A line's way through the tree is fixed: its number of words, then its first words without
digits. In the leaf it joins the template that it shares most of its other words with, or founds one;
where they differ, the template gets a variable field. Words with digits are variable from the
start. So "Page 3 of 12" and "Page 8 of 40" are one template, whatever the numbers. A template with variable
fields needs enough fixed words beside them: rows of numbers have nothing in common.

A template is boilerplate if it recurs in documents that are otherwise different. Copies of one
document also share their lines, so a group of copies counts as one document, however many
they are. What only copies share is left alone, so removing copies stays possible and loses no text.

Leaves meet distinct lines with their counts, not lines, so a line that every document has is
one row there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponorm.llm.bytetext import mix, stretches, utf8_column, word_bounds, word_hashes
from toponorm.llm.neardup import near_duplicates
from toponorm.llm.worktables import WorkTables

DEPTH = 3
SIMILAR = 0.7
LEAST_DOCUMENTS = 5
LEAST_FIXED = 2
# Looser than for removing copies: heavily edited copies must not count as different documents.
COPY_PERCENT = 50

LINES = "row_key long, line int, leaf long, form_key long, form binary"

_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = utf8_column(batch)
        keys = batch.column("row_key").to_numpy()
        for first, last in stretches(bounds):
            part, own = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
            starts, ends = word_bounds(part, own)
            if not len(starts):
                continue
            words = word_hashes(part, starts, ends)
            digits = np.concatenate(([0], np.cumsum(_DIGIT[part])))
            words[digits[ends] > digits[starts]] = 0
            # A line starts after a line feed or with its text.
            breaks = np.union1d(np.flatnonzero(part == 10) + 1, own[:-1])
            line = np.searchsorted(breaks, starts, side="right") - 1
            heads = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
            sizes = np.diff(np.append(heads, len(starts)))
            leaf = mix(sizes.astype(np.uint64))
            fixed = np.append(np.flatnonzero(words), len(words))
            lead = np.searchsorted(fixed, heads)
            for place in range(DEPTH):
                at = fixed[np.minimum(lead + place, len(fixed) - 1)]
                word = words[np.minimum(at, len(words) - 1)]
                leaf = np.where(at < heads + sizes, mix(leaf + word + (at - heads + 1).astype(np.uint64)), leaf)
            codes = np.maximum(words >> np.uint64(48), words > 0).astype(np.uint16)
            places = mix((np.arange(len(words)) - np.repeat(heads, sizes)).astype(np.uint64) + np.uint64(1))
            form_key = mix(np.add.reduceat(mix(words + places), heads) ^ leaf)
            text = np.searchsorted(own, starts[heads], side="right") - 1
            number = line[heads] - (np.searchsorted(breaks, own[text], side="right") - 1)
            offsets = np.append(2 * heads, 2 * len(codes)).astype(np.int32)
            forms = pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets.tobytes()),
                                                                    pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first + text]), pa.array(number.astype(np.int32)), pa.array(leaf.view(np.int64)),
                 pa.array(form_key.view(np.int64)), forms],
                names=["row_key", "line", "leaf", "form_key", "form"])


class Leaf:
    """The templates of lines with one number of words and the same first words without digits."""

    def __init__(self, words: int):
        self.templates = np.zeros((16, words), np.uint16)
        self.support: list[int] = []

    def join(self, form: np.ndarray, times: int) -> int:
        """The template that the line joins."""
        count = len(self.support)
        if count:
            known, lead = self.templates[:count], min(DEPTH, np.count_nonzero(form))
            # All lines of a leaf have the leading words in common, so these say nothing.
            equal = ((known == form) & (form != 0)).sum(axis=1) - lead
            fixed = ((known != 0) | (form != 0)).sum(axis=1) - lead
            likeness = np.where(fixed > 0, equal / np.maximum(fixed, 1), 1.0)
            best = int(likeness.argmax())
            if likeness[best] >= SIMILAR:
                self.templates[best][self.templates[best] != form] = 0
                self.support[best] += times
                return best
        if count == len(self.templates):
            self.templates = np.concatenate((self.templates, np.zeros_like(self.templates)))
        self.templates[count] = form
        self.support.append(times)
        return count

    def recurs(self, at: int) -> bool:
        """Whether enough lines have a template, and it has enough words of its own."""
        words, fixed = self.templates.shape[1], np.count_nonzero(self.templates[at])
        return self.support[at] >= LEAST_DOCUMENTS and (fixed == words or fixed >= max(LEAST_FIXED, words / 2))


def _grow_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["form_key", "template"]

    def grown(leaf: int, rows: list[tuple]) -> list[tuple]:
        if sum(times for *_, times in rows) < LEAST_DOCUMENTS:
            return []
        tree = Leaf(len(rows[0][1]) // 2)
        joined = [(key, tree.join(np.frombuffer(form, np.uint16), times)) for key, form, times in rows]
        return [(key, int(np.int64(leaf) ^ np.int64(at))) for key, at in joined if tree.recurs(at)]

    current, rows, out = None, [], []
    for batch in batches:
        for leaf, *row in zip(*(batch.column(c).to_pylist() for c in ("leaf", "form_key", "form", "times"))):
            if leaf != current:
                if rows:
                    out += grown(current, rows)
                current, rows = leaf, []
            rows.append(tuple(row))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=names)
            out = []
    if rows and (out := grown(current, rows)):
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=names)


def drop_boilerplate_lines(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each document's text without the lines of recurring templates.

    Returns ``row`` (the given row, or its ``carry`` columns), ``kept`` (the text with those
    lines taken out, line feeds included) and ``dropped`` (their numbers, from 0). A template
    recurs if five documents or more have it that are not copies of each other; how often it
    stands in each does not matter. Documents are copies if they, or others between them, have half
    of their runs of five words in common, so where shared lines make up more than about two thirds
    of each text, they stay.

    A null text stays null and an empty one empty. Blank lines stay. A text may end up empty.
    Repeated rows are treated alike. Other columns may have any name.
    """
    tables = WorkTables(docs.sparkSession, "templates")
    source = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), "text",
                         F.xxhash64("doc_id", "text").alias("row_key"))
    lines = tables.keep("lines", source.select("row_key", "text").mapInArrow(_lines, LINES))
    forms = lines.groupBy("leaf", "form_key").agg(F.any_value("form").alias("form"), F.count(F.lit(1)).alias("times"))
    joined = tables.keep("joined", forms.repartition("leaf").sortWithinPartitions("leaf", F.desc("times"), "form_key")
                         .mapInArrow(_grow_tree, "form_key long, template long"))
    found = tables.keep("found", lines.select("row_key", "line", "form_key").join(joined, "form_key")
                        .select("row_key", "line", "template"))
    tables.drop("lines")
    holders = tables.keep("holders", found.select("template", "row_key").distinct())
    common = holders.groupBy("template").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= LEAST_DOCUMENTS)
    holders = holders.join(common.select("template"), "template")
    copies = near_duplicates(source.join(holders.select("row_key").distinct(), "row_key", "left_semi")
                             .select(F.col("row_key").alias("doc_id"), "text"), COPY_PERCENT)
    groups = tables.keep("copies", copies.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("original")).distinct())
    spread = (holders.join(groups, "row_key").select("template", "original").distinct()
              .groupBy("template").agg(F.count(F.lit(1)).alias("originals"))
              .where(F.col("originals") >= LEAST_DOCUMENTS).select("template"))
    dropped = found.join(spread, "template").groupBy("row_key").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    rest = F.concat_ws("\n", F.filter(F.split("text", "\n", -1), lambda _, at: ~F.array_contains("dropped", at)))
    return (source.join(dropped, "row_key", "left")
            .select("row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("kept"),
                    F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")))
