"""Jobs that embed names with the hashed-trigram encoder instead of a sentence model.

The trigram encoder (``toponorm.functions.trigram``) is deterministic and needs no model
files, so these jobs run end to end from the raw tables: dictionary keys and listing
values are embedded on the fly (each distinct text once) and matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.functions import text
from toponorm.functions.trigram import trigram_vector_py, with_trigram_vector
from toponorm.operators import crawl, dictionary
from toponorm.operators.joins import lookup_join
from toponorm.operators.nearest import nearest
from toponorm.plans.common import DIRECTORY_URL_TEMPLATE, city_dictionary
from toponorm.plans.matching_jobs import attach_matches, listing_texts
from toponorm.session import data_job_dir
from toponorm.sources import store, tables


def listing_name_values(listings: DataFrame) -> DataFrame:
    """Distinct values of ``cidade`` and ``bairro`` taken together (``text``), without null and ''."""
    both = listings.select(F.explode(F.array("cidade", "bairro")).alias("text"))
    return both.where(F.col("text").isNotNull() & (F.col("text") != "")).distinct()


def embed_text_trigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw city and neighborhood value with its trigram vector."""
    values = listing_name_values(tables.read_listings(spark, data_dir))
    return with_trigram_vector(values, "text", "embedding").select("text", "embedding")


def trigram_nearest(queries: DataFrame, query_text: str, query_cols: list[str], candidates: DataFrame,
                    order: list[str]) -> DataFrame:
    """Nearest candidate (by its ``key`` text) of each query text under the trigram
    encoder. Texts are encoded inside the tasks that score them, so no vector column is
    ever written or shipped between stages."""
    return nearest(queries, candidates.withColumn("_key_text", F.col("key")), query_cols=query_cols,
                   query_vector=query_text, candidate_vector="_key_text", order=order,
                   query_encoder=trigram_vector_py, candidate_encoder=trigram_vector_py)


def match_cities_trigram(texts: DataFrame, city_dict: DataFrame) -> DataFrame:
    """Nearest dictionary key of each text under the trigram encoder (ties to the earliest
    dictionary entry): ``text, key, distance``."""
    candidates = city_dict.select("key", "ord_fetch_id", "ord_pos")
    found = trigram_nearest(texts.withColumn("_text", F.col("text")), "_text", ["text"], candidates,
                            ["ord_fetch_id", "ord_pos"])
    return found.select("text", "key", "distance")


def normalize_cities_trigram(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Each listing's nearest dictionary city under the trigram encoder, in ASCII title case
    (``cidade_estimada``), and its official spelling restored from the dictionary
    (``cidade_final``), committed as the enriched table."""
    listings = tables.read_listings(spark, data_dir).select("row_id", "cidade")
    city_dict = city_dictionary(spark, data_dir)
    matches = match_cities_trigram(listing_texts(listings, "cidade"), city_dict)
    matches = store.replace_snapshot(matches, data_job_dir(spark, data_dir, "matches", "city_trigram"))
    titled = matches.withColumn("key", text.title_letters(F.col("key")))
    restored_per_text = dictionary.lookup_with_fallback(titled, "key", city_dict, "final")
    per_text = restored_per_text.select("text", F.col("key").alias("cidade_estimada"), F.col("final").alias("cidade_final"))
    restored = lookup_join(listings, per_text.withColumnRenamed("text", "cidade"), "cidade")
    out = restored.select("row_id", "cidade", "cidade_estimada", "cidade_final")
    return store.replace_snapshot(out, location or data_job_dir(spark, data_dir, "outputs", "normalize_cities_trigram"))


def published_neighborhoods(spark: SparkSession, data_dir: str, template: str = DIRECTORY_URL_TEMPLATE) -> DataFrame:
    """Distinct neighborhood names on the readable directory pages of every slug, with the
    position of their first occurrence (``o_slug, o_page, o_card``)."""
    pages = crawl.directory_pages(tables.read_pages(spark, data_dir), template)
    names = crawl.page_names(crawl.readable_pages(pages)).where(F.col("name").isNotNull())
    first = names.groupBy("name").agg(F.min(F.struct("slug", "page", "card")).alias("_o"))
    return first.select(F.col("name").alias("key"), F.col("_o.slug").alias("o_slug"),
                        F.col("_o.page").alias("o_page"), F.col("_o.card").alias("o_card"))


def normalize_neighborhoods_trigram(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Each listing's nearest published neighborhood name under the trigram encoder."""
    listings = tables.read_listings(spark, data_dir).select("row_id", "bairro")
    queries = listing_texts(listings, "bairro").withColumn("_text", F.col("text"))
    found = trigram_nearest(queries, "_text", ["text"], published_neighborhoods(spark, data_dir),
                            ["o_slug", "o_page", "o_card"])
    matches = store.replace_snapshot(found.select("text", "key", "distance"),
                                     data_job_dir(spark, data_dir, "matches", "neighborhood_trigram"))
    out = attach_matches(listings, "bairro", matches, "bairro_estimado").select("row_id", "bairro", "bairro_estimado")
    return store.replace_snapshot(out, location or data_job_dir(spark, data_dir, "outputs", "normalize_neighborhoods_trigram"))


PROBE_KINDS = ("upper", "no_accents", "drop_last", "suffix")
# Suffix appended to names by the 'suffix' probe: a state abbreviation as exports add it.
STATE_SUFFIX = " - MG"


def match_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of corrupted official names matched back to their own key, per corruption:
    upper-cased, accents removed, last character dropped, state suffix appended."""
    city_dict = city_dictionary(spark, data_dir)
    value = F.col("value")
    with_plain = city_dict.withColumn("_plain", text.strip_marks(value))
    probes = with_plain.select("key", F.explode(F.array(
        F.struct(F.lit("upper").alias("kind"), F.upper(value).alias("text")),
        F.struct(F.lit("no_accents").alias("kind"), F.col("_plain").alias("text")),
        F.struct(F.lit("drop_last").alias("kind"), F.substring(value, 1, F.length(value) - 1).alias("text")),
        F.struct(F.lit("suffix").alias("kind"), F.concat(value, F.lit(STATE_SUFFIX)).alias("text")),
    )).alias("probe")).select(F.col("key").alias("own_key"), "probe.kind", "probe.text")
    probes = probes.withColumn("probe_id", F.xxhash64("own_key", "kind"))
    found = trigram_nearest(probes, "text", ["probe_id", "own_key", "kind"],
                            city_dict.select("key", "ord_fetch_id", "ord_pos"), ["ord_fetch_id", "ord_pos"])
    recovered = found.select("kind", (F.col("key") == F.col("own_key")).alias("ok"))
    per_kind = recovered.groupBy("kind").agg(F.count(F.lit(1)).alias("n_probes"),
                                             F.count(F.when(F.col("ok"), F.lit(1))).alias("n_recovered"))
    return per_kind.select("kind", "n_probes", "n_recovered",
                           (F.col("n_recovered") / F.col("n_probes")).cast(T.DoubleType()).alias("share"))


def neighborhood_match_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of corrupted published neighborhood names matched back to themselves under the
    trigram encoder, per corruption (the same corruptions as for cities)."""
    names = published_neighborhoods(spark, data_dir)
    value = F.col("key")
    with_plain = names.withColumn("_plain", text.strip_marks(value))
    probes = with_plain.select("key", F.explode(F.array(
        F.struct(F.lit("upper").alias("kind"), F.upper(value).alias("text")),
        F.struct(F.lit("no_accents").alias("kind"), F.col("_plain").alias("text")),
        F.struct(F.lit("drop_last").alias("kind"), F.substring(value, 1, F.length(value) - 1).alias("text")),
        F.struct(F.lit("suffix").alias("kind"), F.concat(value, F.lit(STATE_SUFFIX)).alias("text")),
    )).alias("probe")).select(F.col("key").alias("own_key"), "probe.kind", "probe.text")
    probes = probes.withColumn("probe_id", F.xxhash64("own_key", "kind"))
    found = trigram_nearest(probes, "text", ["probe_id", "own_key", "kind"], names, ["o_slug", "o_page", "o_card"])
    recovered = found.select("kind", (F.col("key") == F.col("own_key")).alias("ok"))
    per_kind = recovered.groupBy("kind").agg(F.count(F.lit(1)).alias("n_probes"),
                                             F.count(F.when(F.col("ok"), F.lit(1))).alias("n_recovered"))
    return per_kind.select("kind", "n_probes", "n_recovered",
                           (F.col("n_recovered") / F.col("n_probes")).cast(T.DoubleType()).alias("share"))
