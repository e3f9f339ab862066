"""Cleaning steps for listing exports.

All steps are narrow (row-local) except the empty-column census, which is one global
aggregate with map-side partial counts. They keep every column they do not touch, so
extra columns ride along.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.functions.codes import DEAL_LABELS, STATUS_LABELS, TEST_LISTING_IDS, decode_code

ROW_ID = "row_id"


def is_excluded_id(id_col: Column, ids: Iterable[int]) -> Column:
    """True when the id is in the exclusion list; a null id is never excluded."""
    return id_col.isNotNull() & id_col.isin(list(ids))


def exclude_ids(df: DataFrame, ids: Iterable[int] = TEST_LISTING_IDS, column: str = "id") -> DataFrame:
    """Drop rows whose id is in ``ids``; rows with a null id stay. Written as
    ``id IS NULL OR id NOT IN (...)`` so that the scan receives it as a pushed filter."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(ids)))


def _is_missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_empty_row(df: DataFrame, ignore: Sequence[str] = (ROW_ID,)) -> Column:
    """True when every column outside ``ignore`` is null (NaN counts as null)."""
    checks = [_is_missing(df, name) for name in df.columns if name not in ignore]
    return reduce(lambda a, b: a & b, checks) if checks else F.lit(True)


def drop_empty_rows(df: DataFrame, ignore: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """Drop rows that are null (or NaN) in every column outside ``ignore``."""
    return df.where(~is_empty_row(df, ignore))


def blanks_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn exactly-empty strings into null; whitespace-only text stays as it is."""
    return df.withColumns({c: F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)) for c in columns})


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    return df.na.drop(how="any", subset=list(columns))


def decode_codes(df: DataFrame, deal_column: str = "id_modalidade", status_column: str = "status") -> DataFrame:
    """Replace the deal and status codes by their labels; unlabelled codes become their digits."""
    return df.withColumns({
        deal_column: decode_code(F.col(deal_column), DEAL_LABELS),
        status_column: decode_code(F.col(status_column), STATUS_LABELS),
    })


def cast_to_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Make the given columns text (null stays null), as matching works on text."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def column_census(df: DataFrame, ignore: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """One row per column outside ``ignore``: ``column_name`` and ``kept``, false when the
    column holds no value in any row (NaN counts as missing; '' and empty lists are values).

    One aggregate over the table with partial counts per task; the result never leaves
    Spark.
    """
    names = [n for n in df.columns if n not in ignore]
    counts = df.agg(*[F.count(F.when(~_is_missing(df, n), F.lit(1))).alias(f"c{i}") for i, n in enumerate(names)])
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), (F.col(f"c{i}") > 0).alias("kept"))
                        for i, n in enumerate(names)])
    return counts.select(F.inline(entries))


def drop_empty_columns(df: DataFrame, protect: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """Drop columns that hold no value at all. Columns in ``protect`` always stay.

    The census is one action; the resulting schema depends on the data, so pipelines
    that need fixed columns protect them.
    """
    census = column_census(df, ignore=protect)
    empty = {row["column_name"] for row in census.where(~F.col("kept")).collect()}
    return df.select([c for c in df.columns if c not in empty])


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def clean_records(df: DataFrame, *, ids: Iterable[int] = TEST_LISTING_IDS, city: str = "cidade",
                  neighborhood: str = "bairro", drop_columns: bool = False, blank_all_text: bool = False,
                  protect: Sequence[str] = (ROW_ID, "id", "id_modalidade", "status", "cidade", "bairro")) -> DataFrame:
    """Prepare listings for matching, in this order: drop excluded ids, drop empty rows,
    optionally drop all-empty columns, turn '' into null in the name columns (in every text
    column with ``blank_all_text``), drop rows without a city, and decode the code columns.
    The column census comes before the blanks, so a column holding only '' is kept (and
    then holds only nulls)."""
    out = exclude_ids(df, ids)
    if drop_columns:
        out = drop_empty_columns(drop_empty_rows(out), protect=protect)
    else:
        # A row with a city is not empty, so the empty-row rule has nothing left to drop and
        # the scan reads only the columns that the result uses. The column census above must
        # see the rows without a city too.
        out = out.where(F.col(city).isNotNull() & (F.col(city) != ""))
    blanks = text_columns(out) if blank_all_text else [c for c in (city, neighborhood) if c in out.columns]
    out = blanks_to_null(out, blanks)
    out = require_columns(out, [city])
    return decode_codes(out)


def kept_rows(df: DataFrame, *, ids: Iterable[int] = TEST_LISTING_IDS, city: str = "cidade",
              blank_columns: Sequence[str] = ("cidade",)) -> DataFrame:
    """The rows the cleaning keeps, with their raw codes: excluded ids and rows without a city
    (all empty rows among them) removed, '' turned into null in ``blank_columns``."""
    out = exclude_ids(df, ids).where(F.col(city).isNotNull() & (F.col(city) != ""))
    return blanks_to_null(out, list(blank_columns))


def drop_reason(df: DataFrame, *, ids: Iterable[int] = TEST_LISTING_IDS, city: str = "cidade") -> Column:
    """Why the cleaning removes a row (first rule that applies), or null when it keeps it."""
    city_col = F.col(city)
    return (F.when(is_excluded_id(F.col("id"), ids), F.lit("excluded_id"))
            .when(is_empty_row(df), F.lit("empty_row"))
            .when(city_col.isNull() | (city_col == ""), F.lit("no_city")))


def dropped_rows(df: DataFrame, *, ids: Iterable[int] = TEST_LISTING_IDS, city: str = "cidade") -> DataFrame:
    """Rows the cleaning removes, with ``row_id``, ``id`` and ``reason``."""
    return (df.select("row_id", "id", drop_reason(df, ids=ids, city=city).alias("reason"))
            .where(F.col("reason").isNotNull()))
