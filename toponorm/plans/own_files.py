"""The whole job on a user's own files: a JSON export with any columns, dictionaries that
already exist as JSON files, and the user's encoder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponorm.functions.codes import DEAL_LABELS, STATUS_LABELS, decode_code
from toponorm.operators import cleaning
from toponorm.operators.nearest import nearest
from toponorm.plans.matching_jobs import attach_matches, listing_texts
from toponorm.sources import files, store
from toponorm.sources.json_arrays import import_array


def _nearest_entries(records: DataFrame, column: str, entries: DataFrame, encoder) -> DataFrame:
    found = nearest(listing_texts(records, column).withColumn("_text", F.col("text")),
                    entries.select("key", "ord", F.col("key").alias("_key_text")), query_cols=["text"],
                    query_vector="_text", candidate_vector="_key_text", order=["ord"],
                    query_encoder=encoder, candidate_encoder=encoder)
    return found.select("text", "key")


def normalize_own_files(spark: SparkSession, export: str, city_dictionary: str, neighborhood_dictionary: str,
                        encoder: Callable[[str], Sequence[float]], output: str) -> DataFrame:
    """Clean and match the records of a JSON array file, keeping all their columns.

    Needs the fields ``id``, ``cidade`` and ``bairro``; ``id_modalidade`` and ``status`` are
    decoded if there. The dictionaries are JSON objects and are not rebuilt. ``encoder`` turns a
    text into a vector. Adds ``position`` (in the array, first column), ``cidade_estimada`` (the
    official spelling) and ``bairro_estimado``. The rows are committed at ``output`` as Parquet
    under ``table`` and as CSV for spreadsheets under ``csv``.
    """
    records = cleaning.exclude_ids(import_array(spark, export, f"{output}/import"))
    records = cleaning.require_columns(cleaning.blanks_to_null(records, cleaning.text_columns(records)), ["cidade"])
    for name, labels in (("id_modalidade", DEAL_LABELS), ("status", STATUS_LABELS)):
        if name in records.columns:
            records = records.withColumn(name, decode_code(F.col(name), labels))
    columns = records.columns
    entries = files.read_dictionary(spark, city_dictionary)
    cities = (_nearest_entries(records, "cidade", entries, encoder)
              .join(entries.select("key", "value"), "key").select("text", F.col("value").alias("key")))
    names = _nearest_entries(records, "bairro", files.read_dictionary(spark, neighborhood_dictionary), encoder)
    matched = attach_matches(attach_matches(records, "cidade", cities, "cidade_estimada"), "bairro", names, "bairro_estimado")
    result = store.replace_snapshot(matched.select(*columns, "cidade_estimada", "bairro_estimado"), f"{output}/table")
    files.write_table(result, f"{output}/csv", "csv")
    return result
