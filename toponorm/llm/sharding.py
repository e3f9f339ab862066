"""Placement of documents on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own. The shards take
turns, and each claims the first slot on its list that is still free, until the table is
full. All shards so hold the same number of slots, give or take one, and when a shard joins or
leaves, few slots change hands. A document's slot is a hash of its id, and one look into the
table, which is small and goes to every task, gives its shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def _is_prime(number: int) -> bool:
    return number > 1 and all(number % d for d in range(2, int(number ** 0.5) + 1))


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its place in ``shards``) that holds each slot.

    A shard's preferences follow from its name alone. ``size`` is a prime well above the number
    of shards.
    """
    if not _is_prime(size) or not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("needs distinct shards and a prime table size that is not below their number")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append((int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1))
    table, tried, left = [-1] * size, [0] * len(shards), size
    while True:
        for shard, (offset, skip) in enumerate(orders):
            slot = (offset + tried[shard] * skip) % size
            while table[slot] >= 0:
                tried[shard] += 1
                slot = (offset + tried[shard] * skip) % size
            table[slot] = shard
            left -= 1
            if not left:
                return table


def place_on_shards(docs: DataFrame, shards: list[str], size: int = TABLE_SIZE, carry: list[str] | None = None) -> DataFrame:
    """The shard of each document: ``row`` (the given row, or its ``carry`` columns), ``slot``
    and ``shard``.

    The place depends on ``doc_id`` alone: rows that repeat an id share a shard, and null ids
    share one slot. The lookup table has ``size`` rows whatever the number of documents, so it
    is broadcast. Other columns may have any name, and nothing is shuffled.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, size))],
                                  "slot long, shard string")
    placed = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"),
                         F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(size)).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("row", "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the rows of ``place_on_shards`` as Parquet, one folder a shard (``shard=...``)."""
    placed.select("row.*", "shard").write.partitionBy("shard").parquet(path)
