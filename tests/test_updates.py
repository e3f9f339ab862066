"""Merged loads and changed dictionaries give what one full run gives."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from toponorm.plans import update_jobs
from toponorm.plans.common import CITY_KIND, stored_keys, stored_text_vectors
from toponorm.sources import store, tables

LISTINGS = "row_id long, id long, updated_at timestamp, status long, preco double, cidade string"
NAMES = ["ana", "bela", "caxias", "doze", "elo", "fama", "gota", "hora"]


def vector(name: str) -> list[float]:
    """A place on a line for each name, in steps that leave ties between neighbours."""
    at = sum(map(ord, name.lower())) % 23
    return [float(at), 1.0]


def vectors(spark, names, column):
    return spark.createDataFrame([(name, vector(name)) for name in names], f"{column} string, embedding array<float>")


def nearest_name(text: str | None, keys: list[str], known: list[str]) -> str | None:
    if not text or text not in known or not keys:
        return None
    return min(keys, key=lambda key: (abs(vector(text)[0] - vector(key)[0]), key))


def made_up_listings(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    times = [None, *(dt.datetime(2026, 1, day) for day in (1, 2, 3))]
    texts = [name.title() for name in NAMES] + ["Zeta", "", None]
    return [(row, rng.choice([None, 0, 1, 14, *range(20, 32)]), rng.choice(times), rng.choice([None, 1, 2]), rng.choice([None, 1.5, 2.0]),
             rng.choice(texts)) for row in range(count)]


def merged(loads: list[list[tuple]]) -> dict[int, tuple]:
    """One row at a time, as the loads arrive."""
    table: dict[int, tuple] = {}
    for load in loads:
        table = {i: (*row[:-1], "kept") for i, row in table.items()}
        for row_id, i, at, status, preco, cidade in load:
            if i in (None, 0, 1, 14, 15) or not cidade:
                continue
            old = table.get(i)
            if old is None or (at is not None and (old[1] is None or at > old[1])):
                change = "inserted" if old is None or old[-1] == "inserted" else "updated"
                city = nearest_name(cidade, NAMES, [name.title() for name in NAMES])
                table[i] = (row_id, at, status, preco, cidade, city and city.title(), change)
    return table


def test_merges_loads(spark, scratch):
    rows = made_up_listings(1, 90)
    loads = [rows[:30], rows[30:60], [], rows[60:]]
    texts, keys = vectors(spark, [name.title() for name in NAMES], "text"), vectors(spark, NAMES, "key")

    def merge(number, load):
        table = update_jobs.merge_load(spark, spark.createDataFrame(load, LISTINGS), number, texts, keys, f"{scratch}/table")
        return {r.id: tuple(r)[1:] for r in table.collect()}

    for number in range(len(loads)):
        assert merge(number, loads[number]) == merged(loads[:number + 1])
        assert merge(number, loads[number]) == merged(loads[:number + 1])
    assert len(store.committed_batches(spark, f"{scratch}/table")) == len(loads)


def test_refuses_an_older_load(spark, scratch):
    texts, keys = vectors(spark, ["Ana"], "text"), vectors(spark, NAMES, "key")
    none = spark.createDataFrame([], LISTINGS)
    assert update_jobs.merge_load(spark, none, 3, texts, keys, f"{scratch}/table").count() == 0
    with pytest.raises(ValueError, match="after load 3"):
        update_jobs.merge_load(spark, none, 2, texts, keys, f"{scratch}/table")


def test_a_failed_merge_leaves_the_table(spark, scratch):
    texts, keys = vectors(spark, ["Ana"], "text"), vectors(spark, NAMES, "key")
    first = [(0, 20, None, 1, 1.0, "Ana")]
    update_jobs.merge_load(spark, spark.createDataFrame(first, LISTINGS), 1, texts, keys, f"{scratch}/table")
    bad = spark.createDataFrame([(1, 21, None, 1, 1.0, "Ana")], LISTINGS).withColumn("preco", _failing())
    with pytest.raises(Exception, match="stop here"):
        update_jobs.merge_load(spark, bad, 2, texts, keys, f"{scratch}/table")
    assert [r.id for r in store.read_snapshot(spark, f"{scratch}/table").collect()] == [20]


def _failing():
    from pyspark.sql import functions as F

    return F.raise_error(F.concat(F.lit("stop here "), "cidade")).cast("double")


@pytest.mark.parametrize("seed", [0, 3])
def test_applies_dictionaries(spark, scratch, seed):
    rng = random.Random(seed)
    rows = [(row, cidade) for row, *_, cidade in made_up_listings(seed, 60)]
    known = [name.title() for name in NAMES if rng.random() < 0.9]
    with_vector = [name for name in NAMES if name != "fama"]
    texts, keys = vectors(spark, known, "text"), vectors(spark, with_vector, "key")
    listings = spark.createDataFrame(rows, "row_id long, cidade string")

    def city(text, names):
        key = nearest_name(text, sorted(name for name in names if name in with_vector), known)
        return key and names[key]

    # Empty, grown, respelled and shrunken dictionaries, one after the other.
    steps = [{}] if seed == 3 else [{name: name.upper() for name in rng.sample(NAMES, 3)}]
    for turn in range(2):
        steps.append({name: rng.choice([name.upper(), f"{name} {turn}"]) for name in rng.sample(NAMES, rng.randint(0 if turn else 2, 7))})

    def entries(names):
        return spark.createDataFrame(list(names.items()), "key string, value string")

    update_jobs.match_with_dictionary(spark, listings, entries(steps[0]), texts, keys, scratch)
    for old, new in zip(steps, steps[1:]):
        got = {r.row_id: (r.old_city, r.new_city) for r in update_jobs.apply_dictionary(spark, entries(new), texts, keys, scratch).collect()}
        assert got == {row: (city(text, old), city(text, new)) for row, text in rows if city(text, old) != city(text, new)}
        table = {r.row_id: r.city for r in store.read_snapshot(spark, f"{scratch}/listings").collect()}
        assert table == {row: city(text, new) for row, text in rows}
        batches = store.committed_batches(spark, f"{scratch}/listings")
        assert update_jobs.apply_dictionary(spark, entries(new), texts, keys, scratch).count() == 0
        assert store.committed_batches(spark, f"{scratch}/listings") == batches


def test_neighborhoods_of_new_cities_join_the_dictionary(spark, sf001, scratch):
    listings, pages = tables.read_listings(spark, sf001), tables.read_pages(spark, sf001)
    vectors, keys = stored_text_vectors(spark, sf001), stored_keys(spark, sf001, CITY_KIND)
    middle = listings.selectExpr("percentile_approx(row_id, 0.01)").first()[0]

    def grow(part, read, name):
        table = update_jobs.grow_neighborhoods(spark, part, read, vectors, keys, f"{scratch}/{name}")
        return {r.name: r.city for r in table.collect()}

    early = grow(listings.where(F.col("row_id") <= middle), pages, "grown")
    known = [r.slug for r in spark.read.parquet(f"{scratch}/grown/*").select(F.translate("city", " ", "-").alias("slug")).distinct().collect()]
    # Pages of known cities are not read again: the result is the same without them.
    others = pages.where(~F.regexp_extract("url", "/mg/([^/]+)/", 1).isin(known))
    later = grow(listings.where(F.col("row_id") > middle), others, "grown")
    assert 0 < len(early) < len(later)
    assert later == grow(listings, pages, "at-once")
    batches = len(store.committed_batches(spark, f"{scratch}/grown"))
    assert grow(listings, pages, "grown") == later
    assert len(store.committed_batches(spark, f"{scratch}/grown")) == batches
