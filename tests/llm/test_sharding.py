"""The lookup table's balance and stability, and placement of odd rows."""

from __future__ import annotations

from collections import Counter

from toponorm.llm.sharding import lookup_table, place_on_shards, write_shards


def test_even_and_stable_table():
    shards = [f"shard-{i:03d}" for i in range(50)]
    before = lookup_table(shards, 10007)
    counts = Counter(before)
    assert len(counts) == 50 and max(counts.values()) - min(counts.values()) <= 1
    after = lookup_table(shards[:-1], 10007)
    moved = sum(a != b for a, b in zip(before, after) if a != 49)
    assert moved < 0.1 * 10007


def test_placement(spark, documents, scratch):
    rows = [(i, f"text {i}", "hot" if i % 3 else None) for i in range(3000)] + [(None, None, None), (7, "again", "b")]
    shards = ["a", "b", "c"]
    df = documents(rows).selectExpr("*", "1 as slot")
    placed = place_on_shards(df, shards, 1009).collect()
    assert len(placed) == len(rows)
    table = lookup_table(shards, 1009)
    assert all(shards[table[r.slot]] == r.shard for r in placed)
    assert len({r.shard for r in placed if r.row.doc_id == 7}) == 1
    counts = Counter(r.shard for r in placed)
    assert min(counts.values()) > 900
    write_shards(place_on_shards(df, shards, 1009), scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards").where("shard = 'a'").count() == counts["a"]
    assert place_on_shards(documents([]), shards).count() == 0
