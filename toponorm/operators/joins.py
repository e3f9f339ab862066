"""Joins that attach a lookup table to a large, possibly skewed table.

Listing exports are skewed: one city spelling can hold a large share of all rows. A
shuffle join on such a key sends that share to one task. So a lookup table whose size
is checked to be small is broadcast, and the large side is never shuffled. Beyond the
limit, the hot keys of the large side are found from a sample and split off: their rows
meet a broadcast of just their lookup rows, and only the remaining rows are shuffled.
Adaptive execution (``skewJoin``) still splits any partition that turns out oversized;
the lookup side holds one row per key, so splitting never multiplies work.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
# A lookup table passes through the driver before it reaches the executors, and again for each batch of a stream.
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def max_broadcast_rows(spark: SparkSession) -> int:
    """Row limit for broadcasting a lookup table (``toponorm.broadcast.maxRows``)."""
    return int(spark.conf.get("toponorm.broadcast.maxRows", str(DEFAULT_MAX_BROADCAST_ROWS)))


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: texts and arrays by their length, the rest 8 each."""
    size = F.lit(0)
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            part = F.octet_length(F.col(field.name))
        elif isinstance(field.dataType, T.ArrayType):
            part = F.lit(8) * F.size(F.col(field.name))
        else:
            part = F.lit(8)
        size = size + F.coalesce(part, F.lit(0))
    return size.cast("long")


def fits_broadcast(df: DataFrame, limit: int | None = None, max_bytes: int | None = None) -> bool:
    """Whether ``df`` has at most ``limit`` rows and ``max_bytes`` bytes
    (``toponorm.broadcast.maxBytes``); looks at no more than ``limit + 1`` rows."""
    spark = df.sparkSession
    limit = max_broadcast_rows(spark) if limit is None else limit
    if max_bytes is None:
        max_bytes = int(spark.conf.get("toponorm.broadcast.maxBytes", str(DEFAULT_MAX_BROADCAST_BYTES)))
    rows, size = df.limit(limit + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes(df)), F.lit(0))).first()
    return rows <= limit and size <= max_bytes


_kept: list[DataFrame] = []


def reused(df: DataFrame) -> DataFrame:
    """Keep ``df`` once it is computed, for a plan that reads it more than once.

    Memory first, disk beyond; a lost executor's blocks are recomputed from the lineage.
    """
    _kept.append(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def release_reused() -> None:
    """Let go of all tables that ``reused`` keeps, and of no others."""
    while _kept:
        _kept.pop().unpersist()


def hot_keys(big: DataFrame, on: list[str], fraction: float = 0.01, min_share: float = 0.01) -> list[tuple]:
    """Join keys that hold at least ``min_share`` of a sample of ``big``.

    The sample only finds the keys; no row is dropped. At most 1 / ``min_share`` keys can
    reach the share, so the result is bounded.
    """
    counts = reused(big.sample(fraction=fraction, seed=13).groupBy(*on).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    rows = counts.where(F.col("_n") >= F.lit(min_share * total)).collect()
    return [tuple(row[c] for c in on) for row in rows]


def skew_split_join(big: DataFrame, small: DataFrame, on: list[str], how: str, hot: list[tuple]) -> DataFrame:
    """Join with the hot keys split off: rows with a hot key meet a broadcast of the
    lookup rows of those keys (one per key), the other rows go through a shuffle join,
    so no task receives the whole share of a hot key."""
    spark = big.sparkSession
    fields = [big.schema[c] for c in on]
    hot_df = F.broadcast(spark.createDataFrame(hot, T.StructType(fields)))
    big_hot = big.join(hot_df, on=on, how="left_semi")
    big_cold = big.join(hot_df, on=on, how="left_anti")
    small_hot = F.broadcast(small.join(hot_df, on=on, how="left_semi"))
    return big_hot.join(small_hot, on=on, how=how).unionByName(big_cold.join(small, on=on, how=how))


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "left",
                limit: int | None = None) -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``on``), broadcasting ``small`` when its size
    is checked to be within the limit, and otherwise shuffling with the hot keys of
    ``big`` split off (``skew_split_join``).

    The lookup side is kept once computed, so the job that checks its size also
    produces the rows the broadcast ships; nothing upstream runs twice.
    """
    small = reused(small)
    if fits_broadcast(small, limit):
        return big.join(F.broadcast(small), on=on, how=how)
    keys = [on] if isinstance(on, str) else list(on)
    # A stream cannot be sampled ahead of time; its micro-batches rely on adaptive skew splitting.
    if how not in ("left", "inner", "left_semi", "left_anti") or big.isStreaming:
        return big.join(small, on=on, how=how)
    # A null key meets nothing, so its rows, which may be many, stay where they are.
    unmatched = F.exists(F.array(*(F.col(k).isNull() for k in keys)), lambda missing: missing)
    keyed = big.where(~unmatched)
    hot = hot_keys(keyed, keys)
    joined = skew_split_join(keyed, small, keys, how, hot) if hot else keyed.join(small, on=on, how=how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(big.where(unmatched), allowMissingColumns=True)
