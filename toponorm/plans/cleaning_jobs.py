"""Jobs that prepare and audit listing exports before any matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponorm.functions.codes import DEAL_LABELS, STATUS_LABELS, label_of
from toponorm.operators import cleaning
from toponorm.session import data_job_dir
from toponorm.sources import store, tables

CLEAN_COLUMNS = ["row_id", "id", "id_modalidade", "status", "cidade", "bairro"]


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings ready for matching: test ids, empty rows and rows without a city removed,
    '' turned into null in the name columns, codes decoded to labels. Names are copied
    byte for byte."""
    listings = tables.read_listings(spark, data_dir)
    return cleaning.clean_records(listings).select(*CLEAN_COLUMNS)


def quarantine_dropped_listings(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every listing row the cleaning removes, with the first rule that removes it, appended
    to a quarantine table so that no record disappears silently."""
    listings = tables.read_listings(spark, data_dir)
    dropped = cleaning.dropped_rows(listings)
    location = location or data_job_dir(spark, data_dir, "quarantine", "listings")
    batch = store.commit(dropped, location)
    return spark.read.schema(dropped.schema).parquet(batch)


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which listing columns hold no value once excluded ids and empty rows are gone."""
    listings = tables.read_listings(spark, data_dir)
    remaining = cleaning.drop_empty_rows(cleaning.exclude_ids(listings))
    return cleaning.column_census(remaining)


def code_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw (deal code, status code) pair, with labels and whether both are labelled."""
    listings = tables.read_listings(spark, data_dir)
    counts = listings.groupBy("id_modalidade", "status").agg(F.count(F.lit(1)).alias("n_rows"))
    modalidade = label_of(F.col("id_modalidade"), DEAL_LABELS)
    status_label = label_of(F.col("status"), STATUS_LABELS)
    return counts.select(
        "id_modalidade", "status", modalidade.alias("modalidade"), status_label.alias("status_label"),
        (modalidade.isNotNull() & status_label.isNotNull()).alias("labelled"), "n_rows")
