"""Mixing of sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, read again from the front when it ends. A
document's virtual finish time is the number of words its source has sent once it is through,
divided by the source's target. Taking documents in order of that time serves all sources at
rates in proportion to their targets, and the mix ends when the word budget is spent.

Running totals are taken in two steps, within narrow ranges of the order and then over the
ranges' sums, so neither a source that holds most documents nor the whole table is ever
ordered by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponorm.llm.worktables import WorkTables

RANGES = 4096
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, by: list[str], place: Column, order: list[str], value: str, out: str) -> DataFrame:
    """Add the running total of ``value`` over ``order`` within each ``by``. ``place`` numbers
    ranges of the order; it must never fall along it. Rows at one place count together."""
    ranged = rows.withColumn("_range", place)
    keys = [*by, "_range"]
    sums = ranged.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*keys).orderBy(*order).rangeBetween(Window.unboundedPreceding, 0)
    return (ranged.join(before, keys).withColumn(out, F.col("_before") + F.sum(value).over(within))
            .drop("_range", "_before"))


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Each source's share of all words: by weight, but at most ``most_repeats`` times its size,
    with the rest shared anew by weight.

    ``sizes`` has one row a source: ``source`` and ``source_size``. Sources reach their limit in order of limit over weight, so the shares
    follow from running totals in that order.
    """
    by_name = F.col("source").asc_nulls_last()
    rank = Window.orderBy(by_name)
    cap = F.lit(most_repeats) * F.col("source_size")
    table = F.array(*map(F.lit, weights))
    weighted = (sizes.withColumn("weight", F.element_at(table, (F.row_number().over(rank) - 1) % len(weights) + 1))
                .withColumn("ratio", cap / F.col("weight")))
    filled = Window.orderBy("ratio", by_name).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("ratio", by_name).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(filled), F.lit(0)))
             / F.sum("weight").over(rest))
    # The level at which the sources that stay under their limit are served.
    common = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    return (weighted.withColumn("level", level).withColumn("common", common)
            .select("source", "source_size",
                    F.least(cap.cast("double"), F.col("common") * F.col("weight")).alias("target")))


def _stops(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where the mix ends in each source's queue: the last round and place that it takes."""
    queue = running_total(sized, ["source_key"], F.shiftright("turn", 52), ["turn"], "size", "sent")
    rounds = F.least(F.lit(MOST_REPEATS), F.ceil(F.col("target") / F.col("source_size")).cast("int"))
    finish = (F.col("round") * F.col("source_size") + F.col("sent")) / F.col("target")
    timed = (queue.join(targets.where("target > 0"), "source_key")
             .withColumn("round", F.explode(F.sequence(F.lit(0), rounds - 1))).withColumn("finish", finish))
    served = running_total(timed, [], F.floor(F.col("finish") * RANGES), ["finish"], "size", "mixed")
    budget = targets.agg(F.sum("source_size").alias("budget"))
    return (served.join(F.broadcast(budget)).where("mixed <= budget").groupBy("source_key")
            .agg(F.max(F.struct("round", "turn")).alias("stop")))


def mix_sources(docs: DataFrame, weights: list[int], carry: list[str] | None = None) -> DataFrame:
    """How often a mix of all sources takes each document.

    Sources in order of their names by code point, null last, weigh ``weights`` in turn. The
    mix has as many words as the table, and no document is taken more than three times.
    Returns ``row`` (the given row, or its ``carry`` columns), ``size`` (words of the text),
    ``source_size``, ``target`` (words the source should give) and ``copies`` (times the
    document is taken).

    A null text has size 0. A null source is a source; one without any words has target 0 and
    gives nothing. Documents without words cost nothing and are taken with their neighbours in
    the queue. Rows that repeat an id and text are taken together. The same table gives the
    same mix. Other columns may have any name.
    """
    tables = WorkTables(docs.sparkSession, "mixing")
    rows = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
                       F.xxhash64("doc_id", "text").alias("turn"))
    sized = tables.keep("sizes", rows.select("source", "source_key", "turn", "size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = tables.keep("targets", source_targets(totals, weights).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"))
    plan = tables.keep("plan", targets.join(_stops(sized, targets), "source_key", "left"))
    copies = F.when(F.col("stop").isNull(), 0).otherwise(
        F.col("stop.round") + (F.col("turn") <= F.col("stop.turn")).cast("int"))
    return (rows.join(plan, "source_key")
            .select("row", "size", "source_size", "target", copies.alias("copies")))
