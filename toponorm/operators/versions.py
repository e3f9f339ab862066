"""Listing ids that repeat: current versions, exact re-exports, late rows, conflicts.

A listing id can occur many times (re-exports and later updates), and one id may hold
a large share of an export. Every step here is a partial aggregate or works on bounded
slices, so no id's rows are gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.operators.joins import lookup_join


def latest_versions(listings: DataFrame, columns: Sequence[str] = ("row_id", "updated_at", "status", "preco", "cidade", "bairro")) -> DataFrame:
    """One row per non-null id: the row with the greatest ``updated_at`` (null loses to
    any value), ties to the greatest ``row_id``; ``n_versions`` counts the id's rows."""
    rank = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("row_id"))
    chosen = F.max_by(F.struct(*[F.col(c) for c in columns]), rank)
    return (listings.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(chosen.alias("_row"), F.count(F.lit(1)).alias("n_versions"))
            .select("id", *[F.col(f"_row.{c}").alias(c) for c in columns], "n_versions"))


def _canonical(df: DataFrame, name: str):
    # Grouping treats NaN as equal to NaN and -0.0 as 0.0; hash the same canonical form.
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(float("nan")).cast(dtype)).otherwise(c + F.lit(0.0).cast(dtype))
    return c


def repeated_rows(listings: DataFrame, position: str = "row_id") -> DataFrame:
    """Groups of at least two rows equal in every column but ``position``:
    ``first_row_id`` (smallest position), ``n_rows`` and ``id``.

    A hash of each row's content finds the candidate groups first, so only rows whose
    hash repeats are shuffled with their full content; the exact grouping then decides.
    """
    content = [c for c in listings.columns if c != position]
    hashed = listings.withColumn("_h", F.xxhash64(*[_canonical(listings, c) for c in content]))
    repeated_hashes = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    candidates = lookup_join(hashed, repeated_hashes, "_h", how="left_semi")
    groups = (candidates.groupBy(*content)
              .agg(F.min(position).alias("first_row_id"), F.count(F.lit(1)).alias("n_rows")))
    return groups.where(F.col("n_rows") > 1).select("first_row_id", "n_rows", "id")


def late_versions(listings: DataFrame, bucket_rows: int = 1 << 20) -> DataFrame:
    """Rows exported after another version of the same id with a strictly later
    ``updated_at``: ``row_id, id, updated_at, max_earlier``.

    ``max_earlier`` is a running maximum per id in ``row_id`` order, computed in two
    levels so that no task holds all of one id's rows: a maximum per (id, row_id bucket),
    a running maximum over an id's buckets (few per id), and a running maximum inside
    each bucket, started from the maximum of the buckets before it.
    """
    rows = (listings.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
            .select("row_id", "id", "updated_at")
            .withColumn("_bucket", F.floor(F.col("row_id") / F.lit(bucket_rows))))
    per_bucket = rows.groupBy("id", "_bucket").agg(F.max("updated_at").alias("_bucket_max"))
    before = Window.partitionBy("id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("id", "_bucket", F.max("_bucket_max").over(before).alias("_carry"))
    inside = Window.partitionBy("id", "_bucket").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn("_in_bucket", F.max("updated_at").over(inside))
    joined = running.join(carried, ["id", "_bucket"], "inner")
    max_earlier = F.greatest(F.col("_in_bucket"), F.col("_carry"))
    return (joined.withColumn("max_earlier", max_earlier)
            .where(F.col("max_earlier") > F.col("updated_at"))
            .select("row_id", "id", "updated_at", "max_earlier"))


def id_value_conflicts(listings: DataFrame, column: str = "cidade") -> DataFrame:
    """Ids whose rows hold at least two distinct values of ``column`` (null is a value):
    ``id, n_rows, n_values, values`` (distinct non-null values in byte order)."""
    per_value = (listings.where(F.col("id").isNotNull())
                 .groupBy("id", column).agg(F.count(F.lit(1)).alias("_n")))
    per_id = per_value.groupBy("id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.sort_array(F.collect_list(column)).alias("values"))
    return per_id.where(F.col("n_values") >= 2).select("id", "n_rows", "n_values", "values")
