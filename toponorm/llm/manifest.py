"""A Merkle manifest of a dataset: one root digest for all rows and a proof for each.

Rows are leaves in order, and a few consecutive nodes at a time become one parent, up to a root
for each tree (say, a source); the roots of all trees are the leaves of a last tree above them.

A leaf's rank, written in digits of the fan-out, is its way down from the root. So trees are
built by grouping digit columns away, last digit first: each grouping nests the structs of the
children in their parent. This happens within blocks of a few hundred leaves, whose rows one
shuffle brings together; all further groupings find them there. The block roots are the leaves of
the next tier, so no task holds more than blocks, whatever a tree's size.

The way back takes the nested structs apart. At each level a node hands its children the
digests beside them, and exploding the last level gives each leaf with its whole proof. Between
tiers, a block and the proof from its root upwards meet as rows of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponorm.llm.worktables import WorkTables

FANOUT = 3
LEVELS = 5

PATH = "array<struct<before:string,after:string>>"


def digest_of_fields(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each led by its length in bytes, so that no two rows read alike.
    A null field is a single ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
                             for text in texts)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _ranked(nodes: DataFrame, tables: WorkTables, name: str) -> DataFrame:
    """``nodes`` with ``rank``, their place in their tree by ``key`` and digest, and ``size``, their
    tree's number of nodes. Only one row for each tree and partition is summed up."""
    order = ["tree", "key", "digest"]
    placed = tables.keep(name, nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    runs = (placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("count"))
            .select(F.col("tree").alias("run_tree"), F.col("part").alias("run_part"), F.sum("count").over(tree).alias("size"),
                    (F.sum("count").over(tree.orderBy("part")) - F.col("count") - F.col("first")).alias("shift")))
    return (placed.join(runs, F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("part") == F.col("run_part")))
            .select("tree", "size", (F.col("at") + F.col("shift")).alias("rank"), "digest", "item"))


def _blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Nest each block's nodes: ``digest`` is the block's root, ``kids`` the top of its tree."""
    digits = [((F.col("rank") / F.lit(fanout ** level)).cast("long") % fanout).cast("int").alias(f"digit{level}")
              for level in range(levels)]
    block = F.expr(f"rank div {fanout ** levels}").alias("block")
    rows = nodes.select("tree", "size", block, *digits, "digest", F.col("item").alias("below")).repartition("tree", "size", "block")
    for level in range(levels):
        rest = [f"digit{above}" for above in range(level + 1, levels)]
        kid = F.struct(F.col(f"digit{level}").alias("digit"), "digest", "below")
        nested = rows.groupBy("tree", "size", "block", *rest).agg(F.array_sort(F.collect_list(kid), _by_digit).alias("below"))
        # A tree's single node is its root, and no parent stands above it.
        digest = F.when(F.col("size") > fanout ** level, F.sha2(_joined(F.col("below")), 256)).otherwise(F.col("below")[0]["digest"])
        rows = nested.withColumn("digest", digest)
    return rows.withColumnRenamed("below", "kids")


def _by_digit(left: Column, right: Column) -> Column:
    return left["digit"] - right["digit"]


def _leaves(kids: Column, path: Column, size: Column, fanout: int, level: int) -> Column:
    """All leaves below ``kids`` with the digests beside their way up: those before and after it."""
    def step(kid: Column, at: Column) -> Column:
        beside = F.struct(_joined(F.slice(kids, 1, at)).alias("before"), _joined(F.slice(kids, at + 2, fanout)).alias("after"))
        up = F.concat(F.when(size > fanout ** level, F.array(beside)).otherwise(F.array().cast(PATH)), path)
        if level:
            return _leaves(kid["below"], up, size, fanout, level - 1)
        return F.struct(kid["digest"].alias("digest"), kid["below"].alias("item"), up.alias("path"))
    found = F.transform(kids, step)
    return F.flatten(found) if level else found


def merkle_manifest(leaves: DataFrame, tree: str, key: str, leaf: str, carry: list[str] | None = None,
                    fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Digests and proofs of all ``leaves``, whose own digests are in the column ``leaf``.

    Each value of ``tree`` has a tree of its leaves in order of ``key``; the trees follow each other
    by their value's bytes. Returns ``row`` (the given row, or its ``carry`` columns), ``leaf``,
    ``subroot`` (of its tree), ``root`` and ``path``: from the leaf up, the digests ``before`` and
    ``after`` it at each level, joined as text.

    A null in ``tree`` is a tree of its own and comes first, as does a null in ``key``. Leaves with one
    key follow each other by digest, so repeated rows give one root however they are read. An empty table
    gives no rows. Other columns may have any name.
    """
    tables = WorkTables(leaves.sparkSession, "manifest")
    row = F.struct(*(leaves.columns if carry is None else carry))
    nodes = _ranked(leaves.select(F.col(tree).cast("string").alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                                  row.alias("item")), tables, "leaves")
    tiers: list[DataFrame] = []

    def build(nodes: DataFrame) -> DataFrame:
        """Tiers of blocks until each tree has one; returns those last blocks."""
        while True:
            tiers.append(tables.keep(f"tier-{len(tiers)}", _blocks(nodes, fanout, levels)))
            largest = tiers[-1].agg(F.max("size")).first()[0] or 0
            if largest <= fanout ** levels:
                return tiers[-1]
            nodes = tiers[-1].select("tree", F.ceil(F.col("size") / fanout ** levels).alias("size"), F.col("block").alias("rank"),
                                     "digest", F.struct("tree", "block").alias("item"))

    subroots = build(nodes)
    below = len(tiers)
    tops = subroots.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("key"), "digest",
                           F.struct("tree", "block").alias("item"))
    top = build(_ranked(tops, tables, "trees"))

    above = top.select("tree", "block", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for number in reversed(range(len(tiers))):
        blocks = tiers[number].select("tree", "block", "size", "kids")
        met = (blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
               .agg(*(F.first(name, ignorenulls=True).alias(name) for name in ("size", "kids", "path", "subroot", "root"))))
        found = met.select("subroot", "root", F.explode(_leaves(F.col("kids"), F.col("path"), F.col("size"), fanout, levels - 1)).alias("node"))
        subroot = F.col("node.digest") if number == below else F.col("subroot")
        if number:
            above = found.select("node.item.tree", "node.item.block", "node.path", subroot.alias("subroot"), "root")
    return found.select(F.col("node.item").alias("row"), F.col("node.digest").alias("leaf"), "subroot", "root", F.col("node.path").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for a whole path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)
