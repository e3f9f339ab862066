"""Keyed dictionaries and exact lookups.

A dictionary is a table ``(key, value, <first position>)``. When a key occurs several
times, the value of the *last* occurrence wins and the position of the *first* is kept;
both are declarative aggregates (``max_by`` and ``min`` over an order struct), so a key
that holds a large share of the records is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponorm.functions.text import fold_key, key_to_slug, lookup_key, title_letters
from toponorm.operators.joins import lookup_join
from toponorm.sources.payloads import gazetteer_records


def keyed_dictionary(records: DataFrame, key: str, value: str, order: Sequence[str],
                     first_names: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the value of the last record and the order columns of the first.

    ``order`` names the columns that give the record order (compared left to right);
    ``first_names`` renames them in the output.
    """
    first_names = list(first_names or order)
    order_struct = F.struct(*[F.col(c) for c in order])
    agg = (records.where(F.col(key).isNotNull())
           .groupBy(key)
           .agg(F.max_by(F.col(value), order_struct).alias("value"), F.min(order_struct).alias("_first")))
    return agg.select(F.col(key).alias("key"), "value",
                      *[F.col(f"_first.{c}").alias(n) for c, n in zip(order, first_names)])


def city_records(payloads: DataFrame) -> DataFrame:
    """Gazetteer records with their folded key: ``fetch_id, pos, nome, key``."""
    records = gazetteer_records(payloads).where(F.col("nome").isNotNull()).select("fetch_id", "pos", "nome", "uf")
    return records.withColumn("key", fold_key("nome"))


def city_dictionary(payloads: DataFrame) -> DataFrame:
    """Folded municipality name -> official name (last spelling wins, first position kept).

    Columns: ``key, value, ord_fetch_id, ord_pos``.
    """
    return keyed_dictionary(city_records(payloads), "key", "nome", ["fetch_id", "pos"],
                            ["ord_fetch_id", "ord_pos"])


def dictionary_cities(dictionary: DataFrame) -> DataFrame:
    """Cities of a city dictionary for the neighborhood directory: the key, its title-cased
    name (how matched cities are written) and the URL slug (spaces as '-')."""
    return dictionary.select(
        "key", title_letters(F.col("key")).alias("city"),
        key_to_slug(F.col("key")).alias("slug"),
        "ord_fetch_id", "ord_pos")


def lookup_with_fallback(df: DataFrame, column: str, dictionary: DataFrame, output: str,
                         hit_column: str | None = None) -> DataFrame:
    """Replace ``column`` by its dictionary value when its lookup form is a key, else keep
    the lookup form (lowercased, trailing whitespace removed). Null stays null."""
    keyed = df.withColumn("_lookup", lookup_key(F.col(column)))
    entries = dictionary.select(F.col("key").alias("_lookup"), F.col("value").alias("_value"))
    joined = lookup_join(keyed, entries, "_lookup")
    out = joined.withColumn(output, F.coalesce(F.col("_value"), F.col("_lookup")))
    if hit_column:
        out = out.withColumn(hit_column, F.col("_value").isNotNull() & F.col("_lookup").isNotNull())
    return out.drop("_lookup", "_value")


def first_seen(df: DataFrame, column: str, order: str = "row_id") -> DataFrame:
    """Distinct non-null values of ``column`` with the first ``order`` value and the row count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.min(order).alias("first_row_id"), F.count(F.lit(1)).alias("n_rows")))
