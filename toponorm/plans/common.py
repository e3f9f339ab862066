"""Inputs shared by the jobs: stored vectors, the city dictionary, directory settings.

Every job is a function of ``(spark, data_dir)``: ``data_dir`` is the folder holding the
input tables (``property_listings``, ``municipality_payloads``, ``neighborhood_pages``,
``key_vectors``, ``text_vectors``) as Parquet. Jobs that write tables put them under the
session's shared folder, in a subfolder for the data folder (see
``toponorm.session.data_job_dir``), unless given a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponorm.operators import dictionary
from toponorm.sources import tables

# The encoder whose stored vectors the matching jobs use, and the widths of the known encoders.
CURRENT_ENCODER = "enc_v2"
ENCODER_WIDTHS = {"enc_v2": 64, "enc_v1": 32}

# Kinds of stored key vectors: folded city names and neighborhood names as published.
CITY_KIND = "cidade"
NEIGHBORHOOD_KIND = "bairro"

# URLs of the neighborhood directory, by city slug and page number.
DIRECTORY_URL_TEMPLATE = "https://bairros.example.test/mg/{slug}/bairros/{page}/"
MAX_PAGES = 40


def stored_keys(spark: SparkSession, data_dir: str, kind: str, encoder_id: str = CURRENT_ENCODER) -> DataFrame:
    """Candidate keys: one row per distinct key of the stored vectors of ``kind`` and
    ``encoder_id`` (``key, embedding``). Repeated rows are copies, so any one is kept."""
    kv = tables.read_key_vectors(spark, data_dir)
    return (kv.where((F.col("kind") == kind) & (F.col("encoder_id") == encoder_id))
            .select("key", "embedding")
            .dropDuplicates(["key"]))


def stored_text_vectors(spark: SparkSession, data_dir: str, encoder_id: str = CURRENT_ENCODER) -> DataFrame:
    """Stored vectors of raw texts: one row per distinct text (``text, embedding``)."""
    tv = tables.read_text_vectors(spark, data_dir)
    return (tv.where(F.col("encoder_id") == encoder_id)
            .select("text", "embedding")
            .dropDuplicates(["text"]))


def city_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city dictionary built from the municipality payloads."""
    return dictionary.city_dictionary(tables.read_payloads(spark, data_dir))


def city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current city keys (folded municipality names), one row per key."""
    return city_dictionary(spark, data_dir).select("key")
