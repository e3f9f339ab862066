"""Dictionaries and results as files: reading a dictionary stored as one JSON object, and
writing dictionaries and enriched tables in the formats their readers use.

A dictionary file is a single JSON object (``{"key": "value", ...}``) whose member order
is the dictionary order. It is read whole (``wholetext``: one row per file) and exploded
with its positions, so the order survives. Dictionary files are bounded by the gazetteer
they come from; large tables should be stored as Parquet or JSON Lines, which split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.sources import store


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-object dictionary file as ``key, value, ord`` (``ord``: position in the file;
    with several files, ``file`` tells them apart)."""
    raw = spark.read.text(path, wholetext=True).withColumn("file", F.input_file_name())
    entries = raw.select("file", F.posexplode(F.from_json("value", "map<string,string>")).alias("ord", "key", "value"))
    return entries.select("key", "value", F.col("ord").cast("bigint").alias("ord"), "file")


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, structs, maps) as JSON text, for flat formats such as CSV."""
    nested = (T.ArrayType, T.StructType, T.MapType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
                       for f in df.schema.fields])


def write_table(df: DataFrame, location: str, fmt: str = "parquet", max_records_per_file: int = 1_000_000) -> str:
    """Commit ``df`` as a new batch of the table at ``location`` in ``fmt``.

    ``parquet`` and ``json`` (JSON Lines) keep nested columns; ``csv`` writes a header,
    turns nested columns into JSON text and caps rows per file so each file opens in a
    spreadsheet.
    """
    if fmt == "csv":
        return store.commit(_flat(df), location, "csv", header="true",
                            maxRecordsPerFile=str(max_records_per_file))
    return store.commit(df, location, fmt)


def write_dictionary(dictionary: DataFrame, location: str, fmt: str = "parquet") -> str:
    """Store a dictionary (``key, value`` and its order columns), replacing the earlier
    one for every reader of the newest batch."""
    return write_table(dictionary, location, fmt)


def write_results(enriched: DataFrame, location: str, fmt: str = "parquet") -> str:
    """Store an enriched listing table with ``row_id`` first."""
    columns = ["row_id"] + [c for c in enriched.columns if c != "row_id"]
    return write_table(enriched.select(*columns), location, fmt)
