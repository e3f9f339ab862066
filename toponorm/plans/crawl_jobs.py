"""Jobs over the crawled neighborhood directory: URLs to request, pages to trust, cards,
page runs, and the neighborhood dictionary built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.functions.html_cards import page_cards
from toponorm.operators import crawl, dictionary
from toponorm.operators.joins import lookup_join
from toponorm.plans.common import DIRECTORY_URL_TEMPLATE, MAX_PAGES, city_dictionary
from toponorm.session import data_job_dir
from toponorm.sources import store, tables

NEIGHBORHOOD_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("first_city", T.StringType()),
    T.StructField("first_page", T.IntegerType()),
    T.StructField("first_card", T.IntegerType()),
])


def _directory(spark: SparkSession, data_dir: str, template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    return crawl.directory_pages(tables.read_pages(spark, data_dir), template)


def page_urls(spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES,
              template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Directory URLs to request for every dictionary city, pages 1 to ``max_pages``."""
    cities = dictionary.dictionary_cities(city_dictionary(spark, data_dir)).select("slug").distinct()
    pages = cities.select("slug", F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page"))
    return pages.select("slug", F.col("page").cast("int").alias("page"),
                        crawl.page_url(template, F.col("slug"), F.col("page")).alias("url"))


def latest_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per URL: the latest fetch, with the number of fetches."""
    return crawl.latest_fetch(tables.read_pages(spark, data_dir))


def quarantine_bad_pages(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Fetched pages that cannot be trusted as complete, appended to a quarantine table."""
    bad = crawl.bad_pages(tables.read_pages(spark, data_dir))
    batch = store.commit(bad, location or data_job_dir(spark, data_dir, "quarantine", "pages"))
    return spark.read.schema(bad.schema).parquet(batch)


def extract_neighborhood_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per card on each current page, in page order: url, card position, name."""
    current = crawl.latest_fetch(tables.read_pages(spark, data_dir))
    cards = current.select("url", F.posexplode(page_cards(F.col("html"))).alias("card", "name"))
    return cards.select("url", F.col("card").cast("int").alias("card"), "name")


def until_first_empty_page(spark: SparkSession, data_dir: str, template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Per city slug, the pages a crawler reads: 1 up to the first missing or empty page."""
    pages = _directory(spark, data_dir, template)
    return crawl.readable_pages(pages).select("slug", "page", "url", "n_cards")


def crawl_coverage(spark: SparkSession, data_dir: str, template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Per crawled slug: pages read, how the run ends, stale pages beyond it, names read,
    fetches and failed fetches."""
    raw = tables.read_pages(spark, data_dir)
    pattern = crawl.url_pattern(template)
    fetch_stats = (raw.where(F.col("url").rlike(pattern))
                   .withColumn("slug", F.regexp_extract("url", pattern, 1))
                   .groupBy("slug")
                   .agg(F.count(F.lit(1)).alias("fetches"),
                        F.count(F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(1))).alias("not_ok")))
    pages = crawl.directory_pages(raw, template)
    gaps = crawl.first_gap(pages)
    with_k = lookup_join(pages, gaps, "slug", how="inner")
    named = F.size(F.filter("cards", lambda n: n.isNotNull() & (F.length(n) > 0)))
    per_slug = with_k.groupBy("slug").agg(
        F.first("k").alias("k"),
        F.count(F.when(F.col("page") == F.col("k"), F.lit(1))).alias("_k_present"),
        F.count(F.when(F.col("page") > F.col("k"), F.lit(1))).alias("beyond_pages"),
        F.coalesce(F.sum(F.when(F.col("page") < F.col("k"), named)), F.lit(0)).alias("names"))
    joined = per_slug.join(fetch_stats, "slug", "left")
    return joined.select(
        "slug",
        (F.col("k") - 1).cast("int").alias("read_pages"),
        F.when(F.col("_k_present") > 0, F.lit("empty")).otherwise(F.lit("missing")).alias("end_kind"),
        F.col("beyond_pages").cast("int").alias("beyond_pages"),
        F.col("names").cast("bigint").alias("names"),
        F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches"),
        F.coalesce(F.col("not_ok"), F.lit(0)).cast("bigint").alias("not_ok"))


def crawl_frontier(spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES,
                   template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Replay the crawl over the page table: every request per dictionary city, in rounds,
    until a page without cards (or ``max_pages``)."""
    slugs = dictionary.dictionary_cities(city_dictionary(spark, data_dir)).select("slug")
    return crawl.frontier(slugs, _directory(spark, data_dir, template), max_pages)


def neighborhood_occurrences(cities: DataFrame, pages: DataFrame) -> DataFrame:
    """Every named card on the readable pages of the given cities.

    ``cities`` has ``slug``, ``city`` and ``city_order`` (a sortable struct). Output:
    ``name, city, slug, page, card, order`` where ``order`` locates the occurrence in
    (city order, page, card)."""
    readable = crawl.readable_pages(pages)
    names = crawl.page_names(readable).where(F.col("name").isNotNull())
    located = lookup_join(names, cities.select("slug", "city", "city_order"), "slug", how="inner")
    return located.withColumn("order", F.struct("city_order", "page", "card"))


def neighborhood_dictionary_from(occurrences: DataFrame) -> DataFrame:
    """Published neighborhood name -> city of its last occurrence, with its first
    occurrence (city, page, card)."""
    first = F.min(F.struct("order", "city", "page", "card"))
    per_name = occurrences.groupBy("name").agg(F.max_by("city", "order").alias("value"), first.alias("_first"))
    return per_name.select(F.col("name").alias("key"), "value",
                           F.col("_first.city").alias("first_city"),
                           F.col("_first.page").cast("int").alias("first_page"),
                           F.col("_first.card").cast("int").alias("first_card"))


def _dictionary_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = dictionary.dictionary_cities(city_dictionary(spark, data_dir))
    return cities.select("slug", "city", F.struct("ord_fetch_id", "ord_pos").alias("city_order"))


def neighborhood_dictionary(spark: SparkSession, data_dir: str, template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """The neighborhood dictionary over every dictionary city (not stored)."""
    occurrences = neighborhood_occurrences(_dictionary_cities(spark, data_dir), _directory(spark, data_dir, template))
    return neighborhood_dictionary_from(occurrences)


def build_neighborhood_dictionary(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Build the neighborhood dictionary from the crawled pages and store it as the new
    snapshot of its table."""
    location = location or data_job_dir(spark, data_dir, "dictionaries", "neighborhood")
    return store.replace_snapshot(neighborhood_dictionary(spark, data_dir), location, NEIGHBORHOOD_DICTIONARY_SCHEMA)


def ensure_neighborhood_dictionary(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The stored neighborhood dictionary when committed; otherwise build, store and return it."""
    location = location or data_job_dir(spark, data_dir, "dictionaries", "neighborhood")
    stored = store.read_snapshot(spark, location, NEIGHBORHOOD_DICTIONARY_SCHEMA)
    if stored is not None:
        return stored
    return store.replace_snapshot(neighborhood_dictionary(spark, data_dir), location, NEIGHBORHOOD_DICTIONARY_SCHEMA)


def neighborhood_homonyms(spark: SparkSession, data_dir: str, template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Neighborhood names published under more than one city slug."""
    readable = crawl.readable_pages(_directory(spark, data_dir, template))
    names = crawl.page_names(readable).where(F.col("name").isNotNull())
    per_name = names.groupBy("name").agg(F.sort_array(F.collect_set("slug")).alias("slugs"))
    return (per_name.withColumn("n_slugs", F.size("slugs").cast("int"))
            .where(F.col("n_slugs") >= 2))


def neighborhood_dictionary_conflicts(spark: SparkSession, data_dir: str,
                                      template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Neighborhood names whose dictionary city (the city of their last occurrence) is not
    the city they were first published under: ``key, value, first_city, n_cities`` with
    ``n_cities`` the number of dictionary cities publishing the name. These are the names
    whose city the dictionary decides by crawl order alone."""
    occurrences = neighborhood_occurrences(_dictionary_cities(spark, data_dir), _directory(spark, data_dir, template))
    per_name = occurrences.groupBy("name").agg(
        F.max_by("city", "order").alias("value"),
        F.min_by("city", "order").alias("first_city"),
        F.countDistinct("city").alias("n_cities"))
    return (per_name.where(F.col("value") != F.col("first_city"))
            .select(F.col("name").alias("key"), "value", "first_city", "n_cities"))


def page_limit_report(spark: SparkSession, data_dir: str, max_pages: int = 1,
                      template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Cities whose crawl would end at ``max_pages`` and not at an empty page, and what that
    costs: ``slug``, ``cut_pages`` (readable pages beyond the limit, perhaps none) and
    ``lost_names`` (names published only on those pages). The default shows what a crawl of
    first pages alone would miss."""
    pages = crawl.readable_pages(_directory(spark, data_dir, template))
    runs = pages.groupBy("slug").agg(F.max("page").alias("last")).where(F.col("last") >= max_pages)
    names = crawl.page_names(pages).where(F.col("name") != "").groupBy("slug", "name").agg(F.min("page").alias("first"))
    lost = (names.where(F.col("first") > max_pages).groupBy("slug")
            .agg(F.sort_array(F.collect_list("name")).alias("lost_names")))
    return runs.join(lost, "slug", "left").select(
        "slug", (F.col("last") - max_pages).cast("int").alias("cut_pages"),
        F.coalesce("lost_names", F.array().cast("array<string>")).alias("lost_names"))


def crawl_retry_list(spark: SparkSession, data_dir: str, max_pages: int | None = None,
                     template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Directory URLs to fetch again so that every dictionary city's page run is complete,
    however long (the dictionary build has no page limit either):
    ``url, slug, page, reason`` ('not_fetched', 'http_status', 'empty' or 'truncated')."""
    slugs = dictionary.dictionary_cities(city_dictionary(spark, data_dir)).select("slug")
    return crawl.retry_list(slugs, _directory(spark, data_dir, template), max_pages, template)
