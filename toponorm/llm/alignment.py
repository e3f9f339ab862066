"""Alignment of two tokenizers over the bytes of each text.

Both tokenizers cut the same bytes, at different places. Two tokens overlap if they cover a
common byte: the product of the first one's (token, byte) incidence with the second one's,
turned, has exactly these links, with the shared bytes as values. Where both cut at the same
byte, a group ends; all tokens of a group are linked, which the product of the two
(token, group) incidences counts. Group links tell which ids of one vocabulary stand for which of
the other: an id pair that many documents link is a translation, a rare one an accident.

Neither tokenizer joins text across the start of white space after a word, so a text's ids are
those of its words in a row, and the ids of recent words are kept.

Texts are aligned once. Then the documents that link each id pair are counted over the corpus, and
the counts go back to the texts. The most common pairs, at most ``max_pairs``, go to the tasks as one
array; what the rest adds is found by a join.
"""

from __future__ import annotations

import functools
import gc
import json
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponorm.llm.incidence import gathered, incidence, product
from toponorm.llm.wordtokens import bytes_of_letters
from toponorm.llm.worktables import WorkTables, small_batches

MAX_PAIRS = 2_000_000
KEPT_WORDS = 250_000
STRETCH_BYTES = 250_000
STRETCH_ROWS = 500
BATCH_ROWS = 1000
ROW_GROUP_BYTES = 8 << 20

# A word starts with white space after another word and ends before the next such place.
_WORDS = re.compile(r"[ \n](?:[^ \n]+|(?<=\s)[ \n])*")
# How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")


class ByteLevel:
    """Byte-level BPE from a file of the ``tokenizers`` library. Names of special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        letters, vocabulary = bytes_of_letters(), content["model"]["vocab"]
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if number not in special:
                self.pieces[number] = bytes(letters[letter] for letter in token)
        ranks = {piece: number for number, piece in enumerate(self.pieces) if piece}
        self.encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        return list(map(self.encoding.encode_ordinary, words))


class Pieces:
    """BPE of the ``sentencepiece`` library, which puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(number) for number in range(self.model.get_piece_size())]
        if any(re.search("[^▁][▁\n]|▁\n", name) for name in names):
            raise ValueError("this vocabulary has pieces that reach across words")
        self.pieces = [bytes([int(name[3:-1], 16)]) if self.model.is_byte(number) else name.replace("▁", " ").encode()
                       for number, name in enumerate(names)]
        self.space = names.index("▁")

    def encode(self, words: list[str]) -> list[list[int]]:
        # The model adds a space: leave out the word's own, or take the added one away again.
        found = self.model.encode([word[1:] if word[0] == " " else word for word in words], num_threads=1)
        return [ids[word[0] != " ":] or [self.space] for word, ids in zip(words, found)]


class Words(NamedTuple):
    """The numbers of kept words, and for each vocabulary the ids of all of them in a row, with the
    place where each word's ids start."""

    numbers: dict[str, int]
    ids: tuple[np.ndarray, ...]
    starts: tuple[np.ndarray, ...]


class Aligner:
    """Encodes texts with both vocabularies and tells where their tokens meet."""

    def __init__(self, a_path: str, b_path: str, most_words: int = KEPT_WORDS):
        self.sides = ByteLevel(a_path), Pieces(b_path)
        self.sizes = [np.array([len(piece) for piece in side.pieces]) for side in self.sides]
        self.widths = [len(side.pieces) for side in self.sides]
        numbers = range(max(self.widths))
        self.written = [f"{mark}{number}" for mark in ",;|" for number in numbers]
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.kept_words = 0
        self.words = Words({}, (np.zeros(0, np.int32),) * 2, (np.zeros(1, np.int64),) * 2)
        self.misread: set[str] = set()

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words; none if a vocabulary does not give the word back."""
        self.kept_words += len(words)
        numbers, ids, starts = self.words
        numbers.update(zip(words, range(len(numbers), len(numbers) + len(words))))
        all_ids, all_starts = [], []
        for side, own_ids, own_starts in zip(self.sides, ids, starts):
            found = side.encode(words)
            flat = list(chain.from_iterable(found))
            all_ids.append(np.append(own_ids, np.array(flat, np.int32)))
            all_starts.append(np.append(own_starts, own_starts[-1] + np.cumsum([*map(len, found)])))
            if b"".join(map(side.pieces.__getitem__, flat)) != "".join(words).encode():
                self.misread.update(word for word, ids in zip(words, found) if b"".join(map(side.pieces.__getitem__, ids)) != word.encode())
        self.words = Words(numbers, tuple(all_ids), tuple(all_starts))
        # A long word weighs more than its share.
        self.kept_words += sum(map(len, words)) // 64

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vocabulary, the ids of all texts in a row and how many each text has. A text
        that a vocabulary does not give back byte for byte has none."""
        if self.kept_words > self.most_words:
            self._forget()
        cut = [_WORDS.findall(" " + text) if text else [] for text in texts]
        known = self.words.numbers
        if new := [word for word in set(chain.from_iterable(cut)) if word not in known]:
            self._learn(new)
        if self.misread:
            cut = [words if self.misread.isdisjoint(words) else [] for words in cut]
        ends = np.cumsum([0, *map(len, cut)])
        numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(cut)), np.int64, ends[-1])
        out = []
        for ids, starts in zip(self.words.ids, self.words.starts):
            at, sizes = gathered(starts, numbers)
            out.append((ids[at].astype(np.int64), np.diff(np.append(0, np.cumsum(sizes))[ends])))
        return out

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and groups of each text, and its linked id pairs: how many, which, and how often each."""
        (a, a_counts), (b, b_counts) = self.encode(texts)
        text = np.arange(len(texts))
        a_text, b_text = np.repeat(text, a_counts), np.repeat(text, b_counts)
        a_sizes, b_sizes = self.sizes[0][a], self.sizes[1][b]
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        size = int(a_ends[-1]) if len(a) else 0
        ends_at = np.zeros((2, size + 1), bool)
        ends_at[0, a_ends] = ends_at[1, b_ends] = True
        a_last, b_last = ends_at[1, a_ends], ends_at[0, b_ends]
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        groups = int(a_last.sum())

        covers = incidence(np.repeat(np.arange(len(a)), a_sizes), np.arange(size), len(a), size)
        covered = incidence(np.arange(size), np.repeat(np.arange(len(b)), b_sizes), size, len(b))
        overlaps = np.diff(product(covers, covered).starts)

        # A text's equal ids are one row here, so a long group of few ids costs little.
        rows, row = np.unique(a_text * self.widths[0] + a, return_inverse=True)
        links = product(incidence(row, a_group, len(rows), groups), incidence(b_group, b, groups, self.widths[1]))
        row = np.repeat(rows, np.diff(links.starts))
        owner, pairs = row // self.widths[0], row % self.widths[0] * self.widths[1] + links.columns

        def total(owners: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(owners, values, len(texts)).astype(np.int64)

        counts = np.stack([a_counts, b_counts, total(a_text, a_last), total(owner, links.values), total(a_text, overlaps)], 1)
        return counts, self._groups((a, a_group), (b, b_group), a_counts + b_counts), total(owner), pairs, links.values

    def _groups(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], counts: np.ndarray) -> list[str]:
        """Both sides' ids in one row, group by group, each led by the mark that parts it from the one before."""
        out = np.zeros(len(a[0]) + len(b[0]), np.int64)
        a_upto, b_upto = (np.cumsum(np.bincount(group)) for _, group in (a, b))
        others = np.append(0, b_upto)[a[1]], a_upto[b[1]]
        for mark, (ids, group), before in zip((1, 2), (a, b), others):
            first = np.ones(len(ids), bool)
            np.not_equal(group[1:], group[:-1], out=first[1:])
            out[np.arange(len(ids)) + before] = ids + first * mark * max(self.widths)
        names, ends = list(map(self.written.__getitem__, out.tolist())), np.cumsum(counts).tolist()
        return ["".join(names[low:high])[1:] for low, high in pairwise([0, *ends])]


@functools.lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def _free_words() -> None:
    """Let go of the words that earlier tasks of this Python worker kept."""
    _aligner.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def _lists(counts: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    ends = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(column)) for column in columns]


def _stretches(texts: pa.Array) -> Iterator[slice]:
    """Neighbouring texts that have some ``STRETCH_BYTES`` together, or one that has more."""
    first, held = 0, 0
    for last, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), 1):
        held += size
        if held >= STRETCH_BYTES or last == len(texts):
            yield slice(first, last)
            first, held = last, 0


def _align(a_path: str, b_path: str, kind: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for batch in batches:
            for stretch in _stretches(batch.column("text")):
                own = batch[stretch]
                counts, groups, sizes, pairs, times = aligner.align(own.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [own.column("row"), *(pa.array(counts[:, x]) for x in range(len(COUNTS))),
                     pa.array(groups, pa.string()), *_lists(sizes, pairs.astype(kind), times.astype(np.int32))],
                    names=["row", *COUNTS, "groups", "pairs", "times"])
    return align


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    keys, at = np.unique(np.concatenate([keys for keys, _ in parts]), return_inverse=True)
    return [(keys, np.bincount(at, np.concatenate([counts for _, counts in parts]), len(keys)).astype(np.int64))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents link each pair, added up before they leave the task."""
    _free_words()
    held, size = [], 0

    def sent() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in _merged(held)[0]], names=["pair", "docs"])

    for batch in batches:
        held.append(np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True))
        size += len(held[-1][0])
        if size > 1_000_000:
            held = _merged(held)
            size = len(held[0][0])
            if size > 500_000:
                yield sent()
                held, size = [], 0
    if held:
        yield sent()


def _weigh(table, width: int, exact: bool, pair_type: str):
    """Add up the counts of each text's pairs. A pair outside ``table`` is linked by one document
    if ``exact``; otherwise it is listed for a join. Only the pairs go to Python, not the texts."""
    def part(pair_lists: pa.ListArray, time_lists: pa.ListArray) -> pa.StructArray:
        keys, counts, best = table.value
        pairs, times, rows = pair_lists.flatten().to_numpy(), time_lists.flatten().to_numpy(), len(pair_lists)
        owner = np.repeat(np.arange(rows), pair_lists.value_lengths().to_numpy())
        at = np.searchsorted(keys[:-1], pairs)
        listed = keys[at] == pairs
        docs = np.where(listed, counts[at], int(exact))
        sums = [np.bincount(owner, times * x, rows).astype(np.int64) for x in ((docs == best[pairs // width]) & (docs > 0), docs)]
        rest = np.zeros(len(pairs), bool) if exact else ~listed
        return pa.StructArray.from_arrays([*map(pa.array, sums), *_lists(np.bincount(owner[rest], minlength=rows), pairs[rest], times[rest])],
                                          names=["n_best", "count_sum", "pairs", "times"])

    @F.arrow_udf(f"n_best long, count_sum long, pairs array<{pair_type}>, times array<int>")
    def weigh(pairs: pa.Array, times: pa.Array) -> pa.Array:
        _free_words()
        starts = range(0, max(1, len(pairs)), STRETCH_ROWS)
        return pa.concat_arrays([part(pairs.slice(at, STRETCH_ROWS), times.slice(at, STRETCH_ROWS)) for at in starts])
    return weigh


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, carry: list[str] | None = None,
                     max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Align a byte-level vocabulary (``a_path``, ``tokenizers``) with a piece vocabulary
    (``b_path``, ``sentencepiece``) over each text with a space before it.

    Returns ``row`` (the given row, or its ``carry`` columns), the text's ``groups`` as
    ``a1,a2|b1;a3|b2,b3`` (ids in order) and counts of: tokens (``n_a``, ``n_b``), groups, token pairs
    in one group (``n_links``), token pairs with a common byte (``n_overlaps``), and links whose id pair
    is the most common one of its first id (``n_best``, ties included). ``count_sum`` adds, over all
    links, the number of documents that link the same ids.

    Null and empty texts, and texts that one vocabulary does not give back byte for byte, have no
    tokens: zeros and empty ``groups``. Repeated rows each count as a document. A text is aligned whole,
    however long. Other columns may have any name.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "alignment")
    source = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), "text")
    schema = (f"row {source.schema['row'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in COUNTS) + ", groups string")
    a_width, width = _aligner(a_path, b_path).widths
    # A pair is one number; two vocabularies of some 45,000 ids each need no more than four bytes.
    pair_type, kind = ("int", "int32") if a_width * width < 2 ** 31 else ("long", "int64")
    lists = f", pairs array<{pair_type}>, times array<int>"
    with small_batches(spark, BATCH_ROWS):
        aligned = tables.keep("aligned", source.mapInArrow(_align(a_path, b_path, kind), schema + lists), ROW_GROUP_BYTES)
        pairs = tables.keep("pairs", aligned.select("pairs").mapInArrow(_count, f"pair {pair_type}, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")))

    # The number of pairs by the power of two below their count: at most 63 rows.
    power = F.length(F.bin("docs")) - 1
    sizes = {r.power: r.pairs for r in pairs.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("pairs")).collect()}
    least, listed = max(sizes, default=0) + 1, 0
    while least > 1 and listed + sizes.get(least - 1, 0) <= max_pairs:
        least -= 1
        listed += sizes.get(least, 0)
    exact = least == 1
    common = pairs.where(F.col("docs") >= 2 ** least).toArrow().sort_by("pair")
    first_id = F.expr(f"pair div {width}").alias("a")
    top = pairs.groupBy(first_id).agg(F.max("docs").alias("best"))
    highest, best = top.toArrow(), np.zeros(a_width, np.int64)
    best[highest["a"].to_numpy()] = highest["best"].to_numpy()
    # A last key that no pair has catches what lies beyond the others.
    table = spark.sparkContext.broadcast((np.append(common["pair"].to_numpy(), -1).astype(kind), np.append(common["docs"].to_numpy(), 0), best))

    out = ["row", *COUNTS, "n_best", "count_sum", "groups"]
    weighed = (aligned.withColumn("sums", _weigh(table, width, exact, pair_type)("pairs", "times"))
               .select("row", *COUNTS, "groups", "sums.*"))
    if exact:
        return weighed.select(*out)
    weighed = tables.keep("weighed", weighed.withColumn("number", F.monotonically_increasing_id()), ROW_GROUP_BYTES)
    rare = (pairs.where(F.col("docs") < 2 ** least).withColumn("a", first_id).join(top, "a")
            .select("pair", "docs", (F.col("docs") == F.col("best")).cast("int").alias("is_best")))
    more = (weighed.select("number", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("number", F.col("link.pairs").alias("pair"), "link.times").join(rare, "pair")
            .groupBy("number").agg(F.sum(F.col("times") * F.col("is_best")).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_sum")))
    return (weighed.join(more, "number", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).select(*out))
