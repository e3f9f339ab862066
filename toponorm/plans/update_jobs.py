"""Keeping matched listings current without matching them all again.

``merge_load`` brings a later export into a stored table with one row for each listing;
``apply_dictionary`` carries a changed city dictionary into listings that were matched before;
``grow_neighborhoods`` adds the neighborhoods of cities that are new in the listings. Each changes its
stored table in one commit, and repeating it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.functions import text
from toponorm.operators import cleaning, crawl
from toponorm.operators.joins import lookup_join, reused
from toponorm.operators.nearest import TIE_DECIMALS, nearest
from toponorm.plans.common import DIRECTORY_URL_TEMPLATE
from toponorm.plans.matching_jobs import attach_matches, listing_texts, match_texts
from toponorm.sources import store

LISTING_COLUMNS = ("row_id", "updated_at", "status", "preco", "cidade")

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("first_row", T.LongType()),
    T.StructField("name", T.StringType()),
])


def _is_later(left: str, right: str):
    """Whether one time is strictly later than another; no time is the earliest."""
    return F.col(left).isNotNull() & (F.col(right).isNull() | (F.col(left) > F.col(right)))


def merge_load(spark: SparkSession, load: DataFrame, number: int, vectors: DataFrame, keys: DataFrame, location: str,
               columns: tuple[str, ...] = LISTING_COLUMNS) -> DataFrame:
    """Merge export ``number`` into the table at ``location`` and return the table.

    The table has one row for each ``id``: its ``columns``, the matched city ``cidade_estimada`` and
    ``change``, which tells what this load did: 'inserted', 'updated' or 'kept'. Test listings and rows
    without id or city are left out. A row replaces the stored one if its ``updated_at`` is strictly later;
    of equals, the one with the least ``row_id`` in the earliest load stays.

    Only cities of new and replaced rows are matched (``vectors``: text, embedding; ``keys``: key, embedding). A load
    merged before is not merged again, and one that stopped on the way left the table as it was. Loads are
    merged in order of their numbers; an earlier one than the last raises ``ValueError``.
    """
    tag, done = f"{number:012d}", store.committed_tags(spark, location)
    if tag in done:
        return store.read_snapshot(spark, location)
    if done and tag < max(done):
        raise ValueError(f"load {number} comes after load {int(max(done))} was merged")
    usable = cleaning.exclude_ids(load).where("id is not null and cidade is not null and cidade != ''")
    # The latest row; of equals the first. Negated positions turn the least into the greatest.
    order = F.struct(F.col("updated_at").isNotNull(), "updated_at", -F.col("row_id"))
    newest = usable.groupBy("id").agg(F.max_by(F.struct(*columns), order).alias("row")).select("id", "row.*")
    stored = store.read_snapshot(spark, location)
    if stored is None:
        fresh = reused(newest.withColumn("change", F.lit("inserted")))
    else:
        known = stored.select("id", F.col("updated_at").alias("stored_at"), F.lit(True).alias("known"))
        met = newest.join(known, "id", "left").where(F.col("known").isNull() | _is_later("updated_at", "stored_at"))
        fresh = reused(met.withColumn("change", F.when(F.col("known"), "updated").otherwise("inserted")).drop("stored_at", "known"))
    matches = match_texts(listing_texts(fresh, "cidade"), vectors, keys).withColumn("key", text.title_letters(F.col("key")))
    table = attach_matches(fresh, "cidade", matches, "cidade_estimada").select("id", *columns, "cidade_estimada", "change")
    if stored is not None:
        table = table.unionByName(lookup_join(stored, fresh.select("id"), "id", "left_anti").withColumn("change", F.lit("kept")))
    store.commit_once(table, location, tag)
    return store.read_snapshot(spark, location)


def _entries(dictionary: DataFrame, keys: DataFrame) -> DataFrame:
    """Dictionary entries that a text can match: ``key``, ``value`` and the key's ``embedding``."""
    return dictionary.select("key", "value").join(keys.select("key", "embedding"), "key")


def _with_cities(matches: DataFrame, entries: DataFrame) -> DataFrame:
    return lookup_join(matches, entries.select("key", F.col("value").alias("city")), "key")


def match_with_dictionary(spark: SparkSession, listings: DataFrame, dictionary: DataFrame, vectors: DataFrame, keys: DataFrame,
                          location: str) -> DataFrame:
    """Match all ``listings`` (``row_id``, ``cidade``) and store them: ``row_id, cidade, key, distance, city``.

    ``city`` is the dictionary's value for the key nearest to the city typed; null without a vector. The
    entries that took part are stored beside the table, for later changes.
    """
    entries = reused(_entries(dictionary, keys))
    matches = _with_cities(match_texts(listing_texts(listings, "cidade"), vectors, entries), entries)
    table = lookup_join(listings.select("row_id", "cidade"), matches.withColumnRenamed("text", "cidade"), "cidade")
    stored = store.replace_snapshot(table.select("row_id", "cidade", "key", "distance", "city"), f"{location}/listings")
    store.commit(entries.select("key", "value"), f"{location}/entries")
    return stored


def apply_dictionary(spark: SparkSession, dictionary: DataFrame, vectors: DataFrame, keys: DataFrame, location: str) -> DataFrame:
    """Bring the listings that ``match_with_dictionary`` stored to a new dictionary; return what changed:
    ``row_id, old_city, new_city``, a new spelling included.

    A text is compared only with keys that are new, as it was compared with the others before. If its own
    key is gone, or it had none, it is compared with all. The result equals a full new run. Listings are
    replaced before the entries: after a stop between the two, a repeat finds the same matches again.
    """
    listings = store.read_snapshot(spark, f"{location}/listings")
    before = store.read_snapshot(spark, f"{location}/entries")
    if listings is None or before is None:
        raise ValueError(f"no matched listings at {location}")
    entries = reused(_entries(dictionary, keys))
    added = entries.join(before.select("key"), "key", "left_anti")
    texts = (listings.where("cidade is not null and cidade != ''").groupBy(F.col("cidade").alias("text"))
             .agg(F.any_value(F.struct("key", "distance", "city")).alias("old")))
    standing = lookup_join(texts.withColumn("key", F.col("old.key")), entries.select("key", F.lit(True).alias("stands")), "key")
    known = reused(lookup_join(standing, vectors, "text", "inner"))
    stays, lost = known.where("stands"), known.where("stands is null")
    found = nearest(stays, added, query_cols=["text"]).unionByName(nearest(lost, entries, query_cols=["text"]))

    def ranked(distance: str, key: str):
        return F.struct(F.round(distance, TIE_DECIMALS), F.col(key))

    # A key that is gone is no rival; neither is one that no new key was found for.
    rival = F.col("stands") & (F.col("key").isNull() | (ranked("old.distance", "old.key") < ranked("distance", "key")))
    best = (found.join(known.select("text", "old", "stands"), "text").withColumn("keeps", F.coalesce(rival, F.lit(False)))
            .select("text", "old", F.when(F.col("keeps"), F.col("old.key")).otherwise(F.col("key")).alias("key"),
                    F.when(F.col("keeps"), F.col("old.distance")).otherwise(F.col("distance")).alias("distance")))
    changed = reused(_with_cities(best, entries).where(~F.struct("key", "distance", "city").eqNullSafe(F.col("old")))
                     .select(F.col("text").alias("cidade"), F.struct("key", "distance", "city").alias("new")))
    joined = lookup_join(listings, changed, "cidade")
    if not changed.isEmpty():
        new = [F.when(F.col("new").isNull(), F.col(name)).otherwise(F.col(f"new.{name}")).alias(name) for name in ("key", "distance", "city")]
        store.commit(joined.select("row_id", "cidade", *new), f"{location}/listings")
    store.commit(entries.select("key", "value"), f"{location}/entries")
    return (joined.where(F.col("new").isNotNull() & ~F.col("city").eqNullSafe(F.col("new.city")))
            .select("row_id", F.col("city").alias("old_city"), F.col("new.city").alias("new_city")))


def stored_neighborhoods(spark: SparkSession, location: str) -> DataFrame:
    """The dictionary that ``grow_neighborhoods`` keeps at ``location``: each ``name`` with the ``city``
    that publishes it; of several, the one that came last in the listings."""
    published = store.read_appended(spark, location, PUBLISHED_SCHEMA).where("name is not null")
    return published.groupBy("name").agg(text.title_letters(F.max_by("city", "first_row")).alias("city"))


def grow_neighborhoods(spark: SparkSession, listings: DataFrame, pages: DataFrame, vectors: DataFrame, keys: DataFrame,
                       location: str, template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Add the neighborhoods of cities that are new in ``listings`` to the dictionary at ``location``;
    return the dictionary (``name``, ``city``).

    Stored are the names that each city publishes, and cities that publish none, so no city is read
    twice: only the pages of new ones are parsed, and only their names are written, in one commit. Later
    listings with greater ``row_id`` so give the dictionary that one build over all listings would give; a known
    city keeps its place. Test listings and rows without a city that can be matched are left out."""
    usable = cleaning.exclude_ids(listings).select("row_id", "cidade")
    matches = match_texts(listing_texts(usable, "cidade"), vectors, keys)
    cities = (attach_matches(usable, "cidade", matches, "city").where("city is not null")
              .groupBy("city").agg(F.min("row_id").alias("first_row")))
    known = store.read_appended(spark, location, PUBLISHED_SCHEMA).select("city").distinct()
    new = reused(cities.join(known, "city", "left_anti").withColumn("slug", text.key_to_slug("city")))
    if not new.isEmpty():
        slug = F.regexp_extract("url", crawl.url_pattern(template), 1)
        own = lookup_join(pages.withColumn("slug", slug), new.select("slug").distinct(), "slug", how="inner").drop("slug")
        names = (crawl.page_names(crawl.readable_pages(crawl.directory_pages(own, template)))
                 .where("name is not null").select("slug", "name").distinct())
        store.commit(new.join(names, "slug", "left").select("city", "first_row", "name"), location)
    return stored_neighborhoods(spark, location)
