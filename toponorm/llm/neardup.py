"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct shingles of five words. One pass over the set gives the
signature: the hashes are dealt into bins by their leading bits and each bin keeps its least
hash; an empty bin borrows from a bin that a fixed random sequence of its own picks (optimal
densification). Bands of the signature are buckets; documents that share one are candidates.

Links are looked for where they still join something. First each document is compared with one
centre: of all documents it shares a bucket with, the one with most company, which is the common origin
of a family of copies. This star-shaped step joins most copies with one link each. Then each bucket
compares its members with up to five centres, but only across groups, and a link there joins two groups, not
two documents. Copies of copies may be near each other and near no centre, so members that still lie in
different groups are compared with each other at last. Links count only if the full sets confirm them.

Equal sets are one class from the start: a thousand exact copies cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponorm.llm.bytetext import joined_hashes, mix, stretches, utf8_column, word_bounds, word_hashes
from toponorm.llm.components import components
from toponorm.llm.worktables import WorkTables

SHINGLE_WORDS = 5
BIN_BITS = 7
BANDS = 32
PARITY_BITS = 512

SIGNATURES = "row_key long, doc_id long, n_shingles long, node long, bands array<long>"
SETS = "node long, shingles array<long>, parity array<long>"


def shingle_sets(batch: pa.RecordBatch, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch. A text with fewer words
    than a shingle has them all as its one shingle; a text without words has none."""
    data, bounds = utf8_column(batch)
    for first, last in stretches(bounds):
        part = data[bounds[first]:bounds[last]]
        own = bounds[first:last + 1] - bounds[first]
        starts, ends = word_bounds(part, own)
        words = word_hashes(part, starts, ends)
        shingles = joined_hashes(words, size)
        edges = np.searchsorted(starts, own).tolist()
        for low, high in zip(edges, edges[1:]):
            if high - low >= size:
                ordered = np.sort(shingles[low:high - size + 1])
                new = np.ones(len(ordered), bool)
                np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
                yield ordered[new]
            elif high > low:
                yield joined_hashes(words[low:high], high - low)
            else:
                yield np.zeros(0, np.uint64)


class OnePermutation:
    """Signatures of sorted hash sets: the least hash of each of 2 ** ``bits`` bins."""

    def __init__(self, bits: int = BIN_BITS, bands: int = BANDS):
        self.bins, self.bands = 1 << bits, bands
        self.edges = np.arange(self.bins, dtype=np.uint64) << np.uint64(64 - bits)
        self.donors: list[np.ndarray] = []

    def _donor(self, attempt: int) -> np.ndarray:
        """The bin that each bin asks at its n-th attempt, the same for all documents."""
        while len(self.donors) <= attempt:
            seeds = np.arange(self.bins, dtype=np.uint64) + np.uint64((len(self.donors) + 1) * self.bins)
            self.donors.append((mix(mix(seeds)) % np.uint64(self.bins)).astype(np.int64))
        return self.donors[attempt]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(hashes, self.edges)
        values = hashes[np.minimum(at, len(hashes) - 1)]
        filled = np.ones(self.bins, bool)
        np.greater(at[1:], at[:-1], out=filled[:-1])
        filled[-1] = at[-1] < len(hashes)
        empty, attempt = np.flatnonzero(~filled), 0
        while len(empty):
            donor = self._donor(attempt)[empty]
            found = filled[donor]
            values[empty[found]] = values[donor[found]]
            empty, attempt = empty[~found], attempt + 1
        return values

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """A bucket for each band of each signature (one signature a row)."""
        parts = signatures.reshape(len(signatures), self.bands, -1)
        keys = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), parts.shape[:2])
        for place in range(parts.shape[2]):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, place])
        return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scheme = OnePermutation()
    for batch in batches:
        counts = np.zeros(batch.num_rows, np.int64)
        nodes = np.zeros(batch.num_rows, np.int64)
        signatures = np.zeros((batch.num_rows, scheme.bins), np.uint64)
        for number, hashes in enumerate(shingle_sets(batch)):
            counts[number] = len(hashes)
            if len(hashes):
                nodes[number] = mix(hashes).sum(dtype=np.uint64).view(np.int64)
                signatures[number] = scheme.signature(hashes)
        bands = scheme.band_keys(signatures)
        ends = np.arange(batch.num_rows + 1, dtype=np.int32) * scheme.bands
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_key"), batch.column("doc_id"), pa.array(counts), pa.array(nodes, mask=counts == 0),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))],
            names=["row_key", "doc_id", "n_shingles", "node", "bands"])


def _parity(hashes: np.ndarray) -> np.ndarray:
    """Whether each of 512 parts of a set holds an odd number of hashes, as bits. Each hash that
    only one of two sets has changes one bit, so the sets differ in as many hashes as bits or more."""
    odd = np.bincount((hashes & np.uint64(PARITY_BITS - 1)).view(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column("node")
        pending, parities, at, held = [], [], 0, 0
        for number, hashes in enumerate(shingle_sets(batch)):
            pending.append(hashes.view(np.int64))
            parities.append(_parity(hashes))
            held += len(hashes)
            if held > 1_000_000 or number == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays([nodes.slice(at, len(pending)), pa.array(pending, pa.list_(pa.int64())),
                                                  pa.array(parities, pa.list_(pa.int64()))],
                                                 names=["node", "shingles", "parity"])
                at, pending, parities, held = number + 1, [], [], 0


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` in 100 of their union."""
    sized = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return (sized.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("both"))
            .where(F.lit(100) * F.col("shared") >= F.lit(percent) * (F.col("both") - F.col("shared")))
            .select("a", "b"))


def _grouped(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Members of buckets whose members lie in different groups, with their ``component``."""
    if groups is not None:
        members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = (members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least != most").select("bucket"))
    return members.join(split, "bucket")


def _joined(groups: DataFrame, links: DataFrame, tables: WorkTables, name: str) -> DataFrame:
    """``groups`` after the components ``a`` and ``b`` of each link became one."""
    merged = components(links, tables, name)
    roots = merged.select(F.col("node").alias("component"), F.col("component").alias("root"))
    moved = groups.join(roots, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
    # The least node of a group is not listed in it, so no node is listed twice.
    return tables.keep(f"{name}-groups", moved.unionByName(merged))


def _linked(members: DataFrame, sets: DataFrame, tables: WorkTables, percent: int) -> DataFrame:
    """Components of the nodes in ``members`` over all confirmed links within buckets. No pair within
    a bucket is left untested that could join two components."""
    def confirmed_across(pairs: DataFrame, name: str) -> DataFrame:
        """Confirmed pairs of nodes, as links between their components."""
        pairs = tables.keep(f"{name}-pairs", pairs.distinct())
        ends = _confirmed(pairs.select("a", "b"), sets, percent).join(pairs, ["a", "b"])
        return tables.keep(name, ends.select(F.greatest("a_group", "b_group").alias("a"), F.least("a_group", "b_group").alias("b")).distinct())

    origin = F.max(F.struct("company", "node")).alias("origin")
    origins = members.join(members.groupBy("bucket").agg(origin), "bucket").groupBy("node").agg(F.max("origin")["node"].alias("origin"))
    first = origins.where("node != origin").select(F.greatest("node", "origin").alias("a"), F.least("node", "origin").alias("b")).distinct()
    groups = tables.keep("first-groups", components(tables.keep("first-links", _confirmed(first, sets, percent)), tables, "first"))

    apart = tables.keep("apart", _grouped(members, groups))
    chance = [F.struct(F.xxhash64("bucket", "node", F.lit(turn)), "node", "component") for turn in range(2)]
    picks = [F.max(F.struct("company", "node", "component")), *map(F.min, chance), *map(F.max, chance)]
    stars = tables.keep("stars", apart.groupBy("bucket").agg(F.array(*(F.struct(pick["node"].alias("node"), pick["component"].alias("component"))
                                                                       for pick in picks)).alias("centres"))
                        .select("bucket", F.explode(F.array_distinct("centres")).alias("centre")))
    pairs = apart.join(stars, "bucket").where("component != centre.component").select(
        F.greatest("node", "centre.node").alias("a"), F.least("node", "centre.node").alias("b"),
        F.greatest("component", "centre.component").alias("a_group"), F.least("component", "centre.component").alias("b_group"))
    groups = _joined(groups, confirmed_across(pairs, "star-links"), tables, "stars-joined")

    untested = _grouped(apart.select("bucket", "node").join(stars.select("bucket", "centre.node"), ["bucket", "node"], "left_anti"), groups)
    sized = sets.select("node", F.size("shingles").alias("size"), "parity")
    rest = tables.keep("rest", untested.join(sized, "node"))
    left, right = rest.alias("left"), rest.alias("right")
    # Sets that share ``percent`` of their union differ in few hashes, so most pairs need no look at the full sets.
    differ = sum(F.bit_count(F.col("left.parity")[at].bitwiseXOR(F.col("right.parity")[at])) for at in range(PARITY_BITS // 64))
    across = left.join(right, (F.col("left.bucket") == F.col("right.bucket")) & (F.col("left.node") > F.col("right.node"))
                       & (F.col("left.component") != F.col("right.component"))
                       & (F.lit(100 + percent) * F.greatest(differ, F.abs(F.col("left.size") - F.col("right.size")))
                          <= F.lit(100 - percent) * (F.col("left.size") + F.col("right.size"))))
    links = confirmed_across(across.select(F.col("left.node").alias("a"), F.col("right.node").alias("b"), F.col("left.component").alias("a_group"),
                                           F.col("right.component").alias("b_group")), "last-links")
    return groups if links.isEmpty() else _joined(groups, links, tables, "last-joined")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by near-equal shingle sets.

    Returns one row for each row given: ``doc_id``, ``n_shingles`` (the set's size),
    ``component_id`` (the least ``doc_id`` reachable over links, itself included) and
    ``kept`` (true for the document that stands for its group). Two documents are linked if
    their sets share at least ``percent`` in 100 of their union. Words are runs of characters
    other than ASCII white space, with A-Z taken as a-z.

    A text that is null, empty or blank has no shingles and is linked with nothing. Rows that
    repeat an id and text are all returned, with the same values. A null id counts as the
    greatest id when a group's least is taken; a group of null ids alone has a null
    ``component_id`` and is kept. Only ``doc_id`` and ``text`` are read.
    """
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.xxhash64("doc_id", "text").alias("row_key"))
    signed = tables.keep("signatures", source.mapInArrow(_signatures, SIGNATURES))
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("row_key").alias("row_key"),
                                                                 F.any_value("bands").alias("bands"))
    placed = nodes.select("node", "row_key", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = tables.keep("members", placed.join(shared, "bucket"))
    company = members.groupBy("node").agg(F.sum("size").alias("company"), F.min("row_key").alias("row_key"))
    sets = tables.keep("sets", source.join(company.select("node", "row_key"), "row_key").select("node", "text")
                       .mapInArrow(_full_sets, SETS))
    members = tables.keep("ranked", members.select("bucket", "node").join(company.select("node", "company"), "node"))
    tables.drop("members")
    groups = _linked(members, sets, tables, percent)
    labelled = (signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    least = (labelled.where("component is not null").groupBy("component")
             .agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("size")).where("size > 1"))
    return (labelled.join(least, "component", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
