"""The whole normalization job and the neighborhood steps that depend on matched cities.

``normalize_places`` and ``normalize_places_trigram`` run the full job:

1. clean the listings (test ids, empty rows and columns, rows without a city);
2. reuse the stored city dictionary, or build it from the municipality payloads;
3. match each distinct city spelling to its nearest dictionary key (``cidade_estimada``,
   ASCII title case);
4. reuse the stored neighborhood dictionary, or build it from the directory pages of
   the matched cities, in order of first appearance in the listings;
5. match each distinct neighborhood spelling to its nearest published name, across all
   cities (``bairro_estimado``);
6. restore the official spelling of each matched city from the dictionary;
7. commit the enriched table, ``row_id`` first.

They differ in the vectors: stored vectors of a sentence model (plus an optional encoder
for texts that have none yet), or the trigram stand-in computed on the fly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.functions import text
from toponorm.functions.encoders import embed_texts, encoder_from_conf
from toponorm.operators import cleaning, crawl, dictionary
from toponorm.operators.joins import lookup_join, reused
from toponorm.operators.nearest import DEFAULT_CELL_ROWS, nearest, score_cells
from toponorm.plans.common import (CITY_KIND, CURRENT_ENCODER, DIRECTORY_URL_TEMPLATE, NEIGHBORHOOD_KIND,
                                   stored_keys, stored_text_vectors)
from toponorm.plans.crawl_jobs import (NEIGHBORHOOD_DICTIONARY_SCHEMA, neighborhood_dictionary_from,
                                       neighborhood_occurrences)
from toponorm.plans.dictionary_jobs import ensure_city_dictionary
from toponorm.plans.matching_jobs import MATCH_SCHEMA, attach_matches, city_enrichment, listing_texts, match_texts
from toponorm.plans.trigram_jobs import match_cities_trigram, trigram_nearest
from toponorm.session import data_job_dir
from toponorm.sources import store, tables

REQUIRED_COLUMNS = ("row_id", "id", "id_modalidade", "status", "cidade", "bairro")


def matched_cities(enriched: DataFrame, city: str = "cidade_estimada") -> DataFrame:
    """Distinct matched cities in order of first appearance (``city_order`` = first
    ``row_id``), with the directory slug of each."""
    firsts = enriched.where(F.col(city).isNotNull()).groupBy(city).agg(F.min("row_id").alias("_first"))
    return firsts.select(F.col(city).alias("city"), text.slugify(F.col(city)).alias("slug"),
                         F.struct("_first").alias("city_order"))


def neighborhood_dictionary_for_cities(spark: SparkSession, data_dir: str, cities: DataFrame,
                                       template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Neighborhood dictionary built only from the directory pages of ``cities``."""
    pages = crawl.directory_pages(tables.read_pages(spark, data_dir), template)
    return neighborhood_dictionary_from(neighborhood_occurrences(cities, pages))


def _ensure_neighborhoods(spark, data_dir, cities, location) -> DataFrame:
    stored = store.read_snapshot(spark, location, NEIGHBORHOOD_DICTIONARY_SCHEMA)
    if stored is not None:
        return stored
    built = neighborhood_dictionary_for_cities(spark, data_dir, cities)
    return store.replace_snapshot(built, location, NEIGHBORHOOD_DICTIONARY_SCHEMA)


def neighborhood_dictionary_for_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood dictionary for the cities matched in the listings (stored vectors),
    read from the directory in the order the cities first appear."""
    listings = tables.read_listings(spark, data_dir).select("row_id", "cidade")
    enriched = city_enrichment(spark, data_dir, listings)
    return neighborhood_dictionary_for_cities(spark, data_dir, matched_cities(enriched))


def neighborhood_city_mismatch(spark: SparkSession, data_dir: str, template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Listings whose matched neighborhood is published only under cities other than the
    listing's matched city: ``row_id, cidade_estimada, bairro_estimado, published_slugs``."""
    listings = tables.read_listings(spark, data_dir).select("row_id", "cidade", "bairro")
    vectors = stored_text_vectors(spark, data_dir)
    city_matches = match_texts(listing_texts(listings, "cidade"), vectors, stored_keys(spark, data_dir, CITY_KIND))
    titled = city_matches.withColumn("key", text.title_letters(F.col("key")))
    nb_matches = match_texts(listing_texts(listings, "bairro"), vectors, stored_keys(spark, data_dir, NEIGHBORHOOD_KIND))
    cities = titled.select(F.col("text").alias("cidade"), F.col("key").alias("cidade_estimada"),
                           text.slugify(F.col("key")).alias("slug"))
    with_city = lookup_join(listings, cities, "cidade")
    both = attach_matches(with_city, "bairro", nb_matches, "bairro_estimado").where(
        F.col("cidade_estimada").isNotNull() & F.col("bairro_estimado").isNotNull())
    pages = crawl.directory_pages(tables.read_pages(spark, data_dir), template)
    names = (crawl.page_names(crawl.readable_pages(pages)).where(F.col("name").isNotNull())
             .select(F.col("name").alias("bairro_estimado"), "slug").distinct())
    # The lists of cities, long for common names, meet only the rows that are reported.
    elsewhere = lookup_join(both, names, ["bairro_estimado", "slug"], how="left_anti")
    published = names.groupBy("bairro_estimado").agg(F.sort_array(F.collect_list("slug")).alias("published_slugs"))
    return (lookup_join(elsewhere, published, "bairro_estimado", how="inner")
            .select("row_id", "cidade_estimada", "bairro_estimado", "published_slugs"))


def neighborhoods_within_city(spark: SparkSession, data_dir: str,
                              template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Each listing's neighborhood matched only against those that its matched city publishes:
    ``row_id, city_key, bairro, bairro_estimado``. Null where the city publishes none that has a
    stored vector, or where a value has no vector.

    Each distinct pair of city and neighborhood text is matched once. A city's pairs are scored
    together with its names; a city with many pairs is dealt over several tasks.
    """
    listings = tables.read_listings(spark, data_dir).select("row_id", "cidade", "bairro")
    vectors = stored_text_vectors(spark, data_dir)
    cities = match_texts(listing_texts(listings, "cidade"), vectors, stored_keys(spark, data_dir, CITY_KIND))
    with_city = attach_matches(listings, "cidade", cities, "city_key").withColumn("slug", text.key_to_slug("city_key"))
    pairs = (with_city.where(F.col("slug").isNotNull() & (F.col("bairro") != ""))
             .select("slug", F.col("bairro").alias("text")).distinct())
    queries = reused(lookup_join(pairs, vectors, "text", how="inner").withColumnRenamed("embedding", "_vec"))
    sizes = queries.groupBy("slug").agg(F.ceil(F.count(F.lit(1)) / DEFAULT_CELL_ROWS).cast("int").alias("_parts"))

    pages = crawl.directory_pages(tables.read_pages(spark, data_dir), template)
    names = (crawl.page_names(crawl.readable_pages(pages)).where(F.col("name").isNotNull())
             .select("slug", F.col("name").alias("key")).distinct())
    named = (lookup_join(names, stored_keys(spark, data_dir, NEIGHBORHOOD_KIND), "key", how="inner")
             .withColumnRenamed("embedding", "_vec"))
    query_cells = lookup_join(queries, sizes, "slug").withColumn("_part", F.pmod(F.xxhash64("text"), F.col("_parts")).cast("int"))
    name_cells = (lookup_join(named, sizes, "slug", how="inner")
                  .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
    scored = score_cells(query_cells, name_cells, ["slug", "_part"], ["slug", "text"], "key", ["key"], 1, "l2")
    matches = scored.select("slug", F.col("text").alias("bairro"), F.col("_key").alias("bairro_estimado"))
    return (lookup_join(with_city, matches, ["slug", "bairro"])
            .select("row_id", "city_key", "bairro", "bairro_estimado"))


def _vectors_for(texts: DataFrame, stored: DataFrame, encoder=None) -> DataFrame:
    """Vectors of ``texts`` (``text``): stored ones, plus the encoder's for the rest when
    an encoder is given (texts without a vector otherwise get no match)."""
    have = lookup_join(texts, stored.select("text", F.col("embedding").cast("array<double>").alias("embedding")),
                       "text", how="inner")
    if encoder is None:
        return have
    missing = lookup_join(texts, stored.select("text"), "text", how="left_anti")
    return have.unionByName(embed_texts(missing, "text", encoder, "embedding"))


KEY_STORE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("encoder_id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])


def key_vectors(spark: SparkSession, data_dir: str, keys: DataFrame, kind: str, encoder_id: str, encoder=None,
                store_location: str | None = None) -> DataFrame:
    """Vectors of dictionary ``keys`` (``key``) for ``encoder_id``: from the key-vector
    table plus the batches appended at ``store_location``. With an encoder, keys that have
    no vector yet are embedded once and appended to the store, so later runs reuse them."""
    location = store_location or data_job_dir(spark, data_dir, "key_vectors")
    base = stored_keys(spark, data_dir, kind, encoder_id).select("key", F.col("embedding").cast("array<double>").alias("embedding"))
    appended = (store.read_appended(spark, location, KEY_STORE_SCHEMA)
                .where((F.col("kind") == kind) & (F.col("encoder_id") == encoder_id))
                .select("key", "embedding").dropDuplicates(["key"]))
    known = base.unionByName(appended.join(base.select("key"), "key", "left_anti"))
    have = lookup_join(keys, known, "key", how="inner")
    if encoder is None:
        return have
    missing = lookup_join(keys, known.select("key"), "key", how="left_anti")
    if missing.limit(1).count() == 0:
        return have
    embedded = embed_texts(missing, "key", encoder, "embedding")
    rows = embedded.select(F.lit(kind).alias("kind"), "key", F.lit(encoder_id).alias("encoder_id"), "embedding")
    batch = store.commit(rows, location)
    fresh = spark.read.schema(KEY_STORE_SCHEMA).parquet(batch).select("key", "embedding")
    return have.unionByName(fresh)


def _finish(cleaned, city_dict, city_matches, nb_matches, output) -> DataFrame:
    # Title case and official spelling are worked out once per distinct city text, then
    # attached to the rows with the neighborhood match.
    titled = city_matches.withColumn("key", text.title_letters(F.col("key")))
    restored = dictionary.lookup_with_fallback(titled, "key", city_dict, "key")
    with_city = attach_matches(cleaned, "cidade", restored, "cidade_estimada")
    with_both = attach_matches(with_city, "bairro", nb_matches, "bairro_estimado")
    result = with_both.select(*cleaned.columns, "cidade_estimada", "bairro_estimado")
    return store.replace_snapshot(result, output)


def _name_columns(cleaned: DataFrame) -> DataFrame:
    """The cleaned rows' identity and name columns, kept once computed. The cleaning reads
    every column (a row is empty only if all are), so the steps that need only the names
    read this narrow table instead of scanning the export again."""
    return reused(cleaned.select("row_id", "cidade", "bairro"))


def _cities_in_order(names: DataFrame, city_matches: DataFrame) -> DataFrame:
    titled = city_matches.withColumn("key", text.title_letters(F.col("key")))
    return matched_cities(attach_matches(names, "cidade", titled, "cidade_estimada"))


def normalize_places(spark: SparkSession, data_dir: str, encoder=None, output: str | None = None,
                     city_dictionary_location: str | None = None,
                     neighborhood_dictionary_location: str | None = None,
                     key_store_location: str | None = None) -> DataFrame:
    """The whole job with a sentence model's vectors: stored key and text vectors of the
    current encoder, and the model for texts and keys that have none; keys it embeds are
    appended to the key-vector store and reused by later runs.

    The model is ``encoder``, or else the one that the session is configured with
    (``toponorm.encoder.modelDir``). Without either, only stored vectors are matched. A stored
    neighborhood dictionary is used as it is, so cities that are new in the listings add no names."""
    if encoder is None and spark.conf.get("toponorm.encoder.modelDir", None):
        encoder = encoder_from_conf(spark)
    encoder_id = encoder.encoder_id if encoder is not None else CURRENT_ENCODER
    listings = tables.read_listings(spark, data_dir)
    cleaned = cleaning.clean_records(listings, drop_columns=True, blank_all_text=True, protect=REQUIRED_COLUMNS)
    names = _name_columns(cleaned)
    city_dict = ensure_city_dictionary(spark, data_dir, city_dictionary_location)
    texts = stored_text_vectors(spark, data_dir, encoder_id)

    city_cands = key_vectors(spark, data_dir, city_dict.select("key"), CITY_KIND, encoder_id, encoder,
                             key_store_location)
    city_found = nearest(_vectors_for(listing_texts(names, "cidade"), texts, encoder), city_cands,
                         query_cols=["text"])
    city_matches = store.replace_snapshot(city_found.select("text", "key", "distance"),
                                          data_job_dir(spark, data_dir, "matches", "places_city"), MATCH_SCHEMA)

    nb_location = neighborhood_dictionary_location or data_job_dir(spark, data_dir, "dictionaries",
                                                                   "places_neighborhood")
    nb_dict = _ensure_neighborhoods(spark, data_dir, _cities_in_order(names, city_matches), nb_location)
    nb_cands = key_vectors(spark, data_dir, nb_dict.select("key"), NEIGHBORHOOD_KIND, encoder_id, encoder,
                           key_store_location)
    nb_found = nearest(_vectors_for(listing_texts(names, "bairro"), texts, encoder), nb_cands, query_cols=["text"])
    nb_matches = store.replace_snapshot(nb_found.select("text", "key", "distance"),
                                        data_job_dir(spark, data_dir, "matches", "places_neighborhood"), MATCH_SCHEMA)
    return _finish(cleaned, city_dict, city_matches, nb_matches,
                   output or data_job_dir(spark, data_dir, "outputs", "normalize_places"))


def normalize_places_trigram(spark: SparkSession, data_dir: str, output: str | None = None,
                             city_dictionary_location: str | None = None,
                             neighborhood_dictionary_location: str | None = None) -> DataFrame:
    """The whole job with the trigram stand-in encoder, from the raw tables to the
    committed enriched table."""
    listings = tables.read_listings(spark, data_dir)
    cleaned = cleaning.clean_records(listings, drop_columns=True, blank_all_text=True, protect=REQUIRED_COLUMNS)
    names = _name_columns(cleaned)
    city_location = city_dictionary_location or data_job_dir(spark, data_dir, "dictionaries", "places_trigram_city")
    city_dict = ensure_city_dictionary(spark, data_dir, city_location)
    city_found = match_cities_trigram(listing_texts(names, "cidade"), city_dict)
    city_matches = store.replace_snapshot(city_found, data_job_dir(spark, data_dir, "matches", "places_trigram_city"),
                                          MATCH_SCHEMA)

    nb_location = neighborhood_dictionary_location or data_job_dir(spark, data_dir, "dictionaries",
                                                                   "places_trigram_neighborhood")
    nb_dict = _ensure_neighborhoods(spark, data_dir, _cities_in_order(names, city_matches), nb_location)
    nb_queries = listing_texts(names, "bairro").withColumn("_text", F.col("text"))
    nb_found = trigram_nearest(nb_queries, "_text", ["text"], nb_dict.select("key"), ["key"])
    nb_matches = store.replace_snapshot(nb_found.select("text", "key", "distance"),
                                        data_job_dir(spark, data_dir, "matches", "places_trigram_neighborhood"),
                                        MATCH_SCHEMA)
    return _finish(cleaned, city_dict, city_matches, nb_matches,
                   output or data_job_dir(spark, data_dir, "outputs", "normalize_places_trigram"))
