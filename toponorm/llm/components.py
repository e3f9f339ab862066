"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step links nodes closer to the least node they know of. The number of steps grows with
the logarithm of a component's size, not with its diameter, and no step gathers a component:
a node's least neighbour is a plain minimum, which Spark combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponorm.llm.worktables import WorkTables


def _starred(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the least node in its neighbourhood: the greater
    neighbours (large star) or the smaller ones and the node itself (small star)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return out.where("a > b").distinct()


def components(links: DataFrame, tables: WorkTables, name: str = "links") -> DataFrame:
    """The least node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has long columns ``a`` and ``b``, in any order and with repeats. Nodes that are
    the least of their component are not listed.
    """
    state = tables.keep(f"{name}-0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    step, before = 0, None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if mark[0] == 0 or mark == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = mark, step + 1
        state = tables.keep(f"{name}-{step}", _starred(_starred(state, large=True), large=False))
        tables.drop(f"{name}-{step - 1}")
