"""Matching raw names to stored keys by vector distance, and the reports built on it.

The shape of every matching job is the same:

1. reduce the listings to the distinct raw texts to match (map-side combined, so a
   dominant spelling costs one row);
2. attach each text's stored vector and find its nearest stored key once
   (``toponorm.operators.nearest``), writing that *match table*;
3. attach the match to every listing row through a size-checked lookup join, so the
   skewed listing side is not shuffled when the match table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.functions import text
from toponorm.functions.codes import DEAL_LABELS, decode_code
from toponorm.operators import cleaning
from toponorm.operators.joins import lookup_join, reused
from toponorm.operators.nearest import nearest
from toponorm.plans.common import CITY_KIND, NEIGHBORHOOD_KIND, stored_keys, stored_text_vectors
from toponorm.session import data_job_dir
from toponorm.sources import store, tables
from toponorm.sources.payloads import gazetteer_records

MATCH_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])


def listing_texts(listings: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` to match (``text``), leaving out null and ''."""
    return (listings.where(F.col(column).isNotNull() & (F.col(column) != ""))
            .select(F.col(column).alias("text")).distinct())


def match_texts(texts: DataFrame, vectors: DataFrame, candidates: DataFrame, **options) -> DataFrame:
    """Nearest candidate key of each text that has a stored vector: ``text, key, distance``."""
    queries = lookup_join(texts, vectors, "text", how="inner")
    return nearest(queries, candidates, query_cols=["text"], **options).select("text", "key", "distance")


def match_table(spark: SparkSession, data_dir: str, kind: str, column: str | None = None,
                location: str | None = None) -> DataFrame:
    """The committed match table for ``kind``: each distinct text (of listing ``column``,
    or every stored text when ``column`` is None) with its nearest stored key."""
    vectors = stored_text_vectors(spark, data_dir)
    texts = vectors.select("text") if column is None else listing_texts(tables.read_listings(spark, data_dir), column)
    matches = match_texts(texts, vectors, stored_keys(spark, data_dir, kind))
    location = location or data_job_dir(spark, data_dir, "matches", f"{kind}_{column or 'all'}")
    return store.replace_snapshot(matches, location, MATCH_SCHEMA)


def city_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored text matched once to its nearest stored city key, with the distance."""
    vectors = stored_text_vectors(spark, data_dir)
    return match_texts(vectors.select("text"), vectors, stored_keys(spark, data_dir, CITY_KIND))


def neighborhood_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored text matched once to its nearest stored neighborhood key."""
    vectors = stored_text_vectors(spark, data_dir)
    return match_texts(vectors.select("text"), vectors, stored_keys(spark, data_dir, NEIGHBORHOOD_KIND))


def city_match_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored text matched to the city key of highest cosine similarity."""
    vectors = stored_text_vectors(spark, data_dir)
    found = nearest(vectors, stored_keys(spark, data_dir, CITY_KIND), query_cols=["text"], metric="cosine")
    return found.select("text", "key", "similarity")


def city_top3_candidates(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest stored city keys of every distinct stored text, with distances."""
    vectors = stored_text_vectors(spark, data_dir)
    found = nearest(vectors, stored_keys(spark, data_dir, CITY_KIND), query_cols=["text"], k=k)
    return found.where(F.col("rank").isNotNull()).select("text", "rank", "key", "distance")


def attach_matches(listings: DataFrame, column: str, matches: DataFrame, output: str,
                   distance: str | None = None) -> DataFrame:
    """Add ``output`` (the matched key) to every listing row; rows whose value has no
    match get null. The row count is unchanged."""
    renamed = matches.select(F.col("text").alias(column), F.col("key").alias(output),
                             *([F.col("distance").alias(distance)] if distance else []))
    return lookup_join(listings, renamed, column)


def normalize_cities(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Each listing's nearest stored city key, written in ASCII title case, committed as
    the enriched table (``row_id`` first)."""
    listings = tables.read_listings(spark, data_dir).select("row_id", "cidade")
    matches = match_table(spark, data_dir, CITY_KIND, "cidade")
    titled = matches.withColumn("key", text.title_letters(F.col("key")))
    out = attach_matches(listings, "cidade", titled, "cidade_estimada").select("row_id", "cidade", "cidade_estimada")
    return store.replace_snapshot(out, location or data_job_dir(spark, data_dir, "outputs", "normalize_cities"))


def normalize_neighborhoods(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Each listing's nearest stored neighborhood key (as published, across all cities),
    committed as the enriched table."""
    listings = tables.read_listings(spark, data_dir).select("row_id", "bairro")
    matches = match_table(spark, data_dir, NEIGHBORHOOD_KIND, "bairro")
    out = attach_matches(listings, "bairro", matches, "bairro_estimado").select("row_id", "bairro", "bairro_estimado")
    return store.replace_snapshot(out, location or data_job_dir(spark, data_dir, "outputs", "normalize_neighborhoods"))


def spelling_variants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched city key: listing rows, distinct raw spellings and the most common spelling."""
    listings = tables.read_listings(spark, data_dir)
    per_value = reused(listings.where(F.col("cidade").isNotNull()).groupBy("cidade")
                       .agg(F.count(F.lit(1)).alias("_n")))
    vectors = stored_text_vectors(spark, data_dir)
    matches = match_texts(per_value.select(F.col("cidade").alias("text")), vectors,
                          stored_keys(spark, data_dir, CITY_KIND))
    matched = per_value.join(matches.withColumnRenamed("text", "cidade"), "cidade", "inner")
    return matched.groupBy("key").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.min_by("cidade", F.struct(-F.col("_n"), F.col("cidade"))).alias("top_spelling"))


def listing_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per matched city key and deal type: rows and distinct ids."""
    listings = tables.read_listings(spark, data_dir)
    kept = cleaning.kept_rows(listings)
    grouped = reused(kept.withColumn("modalidade", decode_code(F.col("id_modalidade"), DEAL_LABELS))
                     .groupBy("cidade", "modalidade", "id").agg(F.count(F.lit(1)).alias("_n")))
    texts = grouped.select(F.col("cidade").alias("text")).distinct()
    matches = match_texts(texts, stored_text_vectors(spark, data_dir), stored_keys(spark, data_dir, CITY_KIND))
    with_city = attach_matches(grouped, "cidade", matches, "city")
    per_id = with_city.groupBy("city", "modalidade", "id").agg(F.sum("_n").alias("_n"))
    return per_id.groupBy("city", "modalidade").agg(F.sum("_n").alias("n_rows"), F.count("id").alias("n_ids"))


def attach_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The official code and state of each cleaned listing's matched city: ``row_id, key,
    municipio_id, uf, candidates``. Municipalities may share a name; then ``candidates`` lists
    their codes and the other two stay null."""
    records = gazetteer_records(tables.read_payloads(spark, data_dir)).where("nome is not null and municipio_id is not null")
    current = records.groupBy("municipio_id").agg(F.max_by(F.struct("nome", "uf"), F.struct("fetch_id", "pos")).alias("_last"))
    per_key = (current.select("municipio_id", "_last.uf", text.fold_key("_last.nome").alias("key")).groupBy("key")
               .agg(F.sort_array(F.collect_list("municipio_id")).alias("candidates"), F.first("uf").alias("uf")))
    listings = cleaning.kept_rows(tables.read_listings(spark, data_dir)).select("row_id", "cidade")
    keys = lookup_join(stored_keys(spark, data_dir, CITY_KIND), per_key.select("key"), "key", how="left_semi")
    matches = match_texts(listing_texts(listings, "cidade"), stored_text_vectors(spark, data_dir), keys)
    coded = lookup_join(matches.select(F.col("text").alias("cidade"), "key"), per_key, "key")
    only = F.size("candidates") == 1
    return lookup_join(listings, coded, "cidade").select(
        "row_id", "key", F.when(only, F.col("candidates")[0]).alias("municipio_id"), F.when(only, F.col("uf")).alias("uf"),
        F.coalesce("candidates", F.array().cast("array<bigint>")).alias("candidates"))


def far_city_matches(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Listing rows whose city value is farther than ``threshold`` from every stored city key."""
    listings = tables.read_listings(spark, data_dir).where(F.col("cidade").isNotNull()).select("row_id", "cidade")
    texts = listings.select(F.col("cidade").alias("text")).distinct()
    matches = match_texts(texts, stored_text_vectors(spark, data_dir), stored_keys(spark, data_dir, CITY_KIND))
    far = matches.where(F.col("distance") > threshold)
    return (lookup_join(listings, far.withColumnRenamed("text", "cidade"), "cidade", how="inner")
            .select("row_id", "cidade", "key", "distance"))


def missing_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city and neighborhood values with no stored vector yet, with their row counts."""
    listings = tables.read_listings(spark, data_dir)
    values = F.filter(F.array_distinct(F.array("cidade", "bairro")), lambda v: v.isNotNull() & (v != ""))
    exploded = listings.select(F.explode(values).alias("text"),
                               F.col("cidade"))
    per_text = exploded.groupBy("text").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("text") == F.col("cidade")).alias("as_city"))
    stored = stored_text_vectors(spark, data_dir).select("text")
    return lookup_join(per_text, stored, "text", how="left_anti").select(
        "text", "n_rows", F.coalesce(F.col("as_city"), F.lit(False)).alias("as_city"))


RESUME_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("cidade_estimada", T.StringType()),
])


def city_enrichment(spark: SparkSession, data_dir: str, listings: DataFrame) -> DataFrame:
    """``row_id, cidade, cidade_estimada`` for the given listing rows."""
    vectors = stored_text_vectors(spark, data_dir)
    matches = match_texts(listing_texts(listings, "cidade"), vectors, stored_keys(spark, data_dir, CITY_KIND))
    titled = matches.withColumn("key", text.title_letters(F.col("key")))
    enriched = attach_matches(listings.select("row_id", "cidade"), "cidade", titled, "cidade_estimada")
    return enriched.select("row_id", "cidade", "cidade_estimada")


def resume_normalize_cities(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Finish a city-matching run whose output table (an append table at ``location``) may
    hold committed rows of an earlier, stopped run: match only the listing rows whose
    ``row_id`` is not there yet, append them as one batch, and return the whole table."""
    location = location or data_job_dir(spark, data_dir, "outputs", "resume_normalize_cities")
    done = store.read_appended(spark, location, RESUME_SCHEMA).select("row_id")
    listings = tables.read_listings(spark, data_dir).select("row_id", "cidade")
    todo = listings.join(done, "row_id", "left_anti")
    store.commit(city_enrichment(spark, data_dir, todo), location)
    return store.read_appended(spark, location, RESUME_SCHEMA)


def city_match_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct stored text: its nearest and second-nearest stored city keys and the
    margin between their distances. A small margin marks a match that could easily have
    gone to another city, so review can start with the most ambiguous texts."""
    vectors = stored_text_vectors(spark, data_dir)
    top2 = nearest(vectors, stored_keys(spark, data_dir, CITY_KIND), query_cols=["text"], k=2)
    pairs = top2.groupBy("text").agg(
        F.max_by(F.struct("key", "distance"), F.when(F.col("rank") == 1, F.lit(1))).alias("_first"),
        F.max_by(F.struct("key", "distance"), F.when(F.col("rank") == 2, F.lit(1))).alias("_second"))
    return pairs.select(
        "text", F.col("_first.key").alias("key"), F.col("_first.distance").alias("distance"),
        F.col("_second.key").alias("runner_up"), F.col("_second.distance").alias("runner_up_distance"),
        (F.col("_second.distance") - F.col("_first.distance")).alias("margin"))


def listings_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per matched (city key, neighborhood key), both matched by stored
    vectors; a null key means the value had no vector (or was empty)."""
    listings = tables.read_listings(spark, data_dir)
    kept = cleaning.kept_rows(listings, blank_columns=("cidade", "bairro"))
    grouped = reused(kept.groupBy("cidade", "bairro", "id").agg(F.count(F.lit(1)).alias("_n")))
    vectors = stored_text_vectors(spark, data_dir)
    cities = match_texts(grouped.select(F.col("cidade").alias("text")).distinct(), vectors,
                         stored_keys(spark, data_dir, CITY_KIND))
    hoods = match_texts(grouped.where(F.col("bairro").isNotNull()).select(F.col("bairro").alias("text")).distinct(),
                        vectors, stored_keys(spark, data_dir, NEIGHBORHOOD_KIND))
    with_keys = attach_matches(attach_matches(grouped, "cidade", cities, "city"), "bairro", hoods, "neighborhood")
    per_id = with_keys.groupBy("city", "neighborhood", "id").agg(F.sum("_n").alias("_n"))
    return per_id.groupBy("city", "neighborhood").agg(F.sum("_n").alias("n_rows"), F.count("id").alias("n_ids"))
