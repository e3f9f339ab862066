"""Jobs over the distinct raw city values of an export: their derived forms and profiles.

Each job first reduces the export to its distinct ``cidade`` values (a partial aggregate,
so a dominant spelling is combined map-side), then works per value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponorm.functions import text
from toponorm.operators.dictionary import first_seen
from toponorm.operators.ranking import global_row_number
from toponorm.sources import tables


def city_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null raw city values (``value``), compared byte for byte."""
    listings = tables.read_listings(spark, data_dir)
    return listings.where(F.col("cidade").isNotNull()).select(F.col("cidade").alias("value")).distinct()


def fold_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded matching key of every distinct raw city value."""
    return city_values(spark, data_dir).select("value", text.fold_key("value").alias("folded"))


def ascii_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw city value as matched names are written (ASCII, title case by letters)."""
    return city_values(spark, data_dir).select("value", text.ascii_title("value").alias("titled"))


def slugify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw city value in the directory's URL slug form."""
    return city_values(spark, data_dir).select("value", text.slugify("value").alias("slug"))


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lookup form of every distinct raw city value (lowercase, trailing whitespace removed)."""
    return city_values(spark, data_dir).select("value", text.lookup_key("value").alias("lookup"))


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city values in order of first appearance: first row, row count and ``seq``."""
    listings = tables.read_listings(spark, data_dir)
    firsts = first_seen(listings, "cidade")
    return global_row_number(firsts, "first_row_id", "seq").select("cidade", "first_row_id", "n_rows", "seq")


def junk_city_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city values with no letter at all ('', blanks, symbols) that would still get a match."""
    listings = tables.read_listings(spark, data_dir)
    counts = listings.where(F.col("cidade").isNotNull()).groupBy("cidade").agg(F.count(F.lit(1)).alias("n_rows"))
    junk = counts.where(~text.has_letter("cidade"))
    kind = (F.when(F.col("cidade") == "", F.lit("empty"))
            .when(text.is_blank("cidade"), F.lit("blank"))
            .otherwise(F.lit("symbols")))
    return junk.select("cidade", kind.alias("kind"), "n_rows")


def approx_spellings_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folded, trimmed city key: exact row count and the number of distinct raw spellings.

    The export is first reduced to one row per raw spelling with its count (map-side
    combined), which is also the only way to fold each spelling once. With the spellings
    already distinct, counting them per key is exact and costs no more than a sketch
    would, so the estimate carries no error.
    """
    listings = tables.read_listings(spark, data_dir)
    spellings = listings.where(F.col("cidade").isNotNull()).groupBy("cidade").agg(F.count(F.lit(1)).alias("_n"))
    keyed = spellings.withColumn("key", text.strip_ascii_space(text.fold_key("cidade")))
    return keyed.groupBy("key").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_spellings"))


def approx_top_city_values(spark: SparkSession, data_dir: str, share: float = 0.0125, tracked: int = 10_000) -> DataFrame:
    """The most frequent raw city values, with estimated counts, in one pass and bounded memory.

    A frequency sketch tracks at most ``tracked`` values in each task, and the tasks' sketches are merged.
    Counts are off by less than 0.05% of the non-null rows. Values with an estimate of at least ``share`` of
    these rows are reported: surely all with 2%, and none below 0.5%.
    """
    listings = tables.read_listings(spark, data_dir).where(F.col("cidade").isNotNull())
    most = math.ceil(2 / share)
    found = listings.agg(F.expr(f"approx_top_k(cidade, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select(F.explode("top").alias("value"), "total").where(F.col("value.count") >= F.col("total") * F.lit(share))
            .select(F.col("value.item").alias("cidade"), F.col("value.count").alias("n_rows")))
