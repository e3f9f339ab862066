"""Jobs over stored vectors beyond exact top-1 matching: an approximate index, key pairs
too close to tell apart, and embedding raw values with a pluggable sentence model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponorm.functions.encoders import embed_texts, encoder_from_conf
from toponorm.operators.approximate import approx_nearest
from toponorm.operators.similarity import pairs_within
from toponorm.plans.common import CITY_KIND, stored_keys, stored_text_vectors
from toponorm.plans.trigram_jobs import listing_name_values
from toponorm.sources import tables


def approx_city_match(spark: SparkSession, data_dir: str, n_lists: int | None = None, n_probe: int = 4) -> DataFrame:
    """Every distinct stored text matched to a near stored city key through an IVF index
    (lists around keys picked by hash, ``n_probe`` lists probed per text), with the true distance."""
    vectors = stored_text_vectors(spark, data_dir)
    return approx_nearest(vectors, stored_keys(spark, data_dir, CITY_KIND), query_cols=["text"],
                          n_lists=n_lists, n_probe=n_probe)


def confusable_city_keys(spark: SparkSession, data_dir: str, radius: float = 0.7) -> DataFrame:
    """Pairs of stored city keys whose vectors are within ``radius`` of each other."""
    return pairs_within(stored_keys(spark, data_dir, CITY_KIND), radius)


def embed_text(spark: SparkSession, data_dir: str, encoder=None, batch_size: int = 64) -> DataFrame:
    """Every distinct raw city and neighborhood value embedded once, in batches, by the
    session's configured sentence model (``toponorm.encoder.modelDir``), or by the
    trigram stand-in when no model is configured. Output: ``text, encoder_id, embedding``."""
    encoder = encoder or encoder_from_conf(spark)
    values = listing_name_values(tables.read_listings(spark, data_dir))
    embedded = embed_texts(values, "text", encoder, "embedding", batch_size)
    return embedded.select("text", F.lit(encoder.encoder_id).alias("encoder_id"), "embedding")
