"""Declared schemas of the input tables and their readers.

Every reader applies a declared schema instead of inferring one, so a job's columns
and types do not depend on what a particular export happens to contain. Parquet
readers keep column pruning and filter pushdown: a job that selects two columns reads
two columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.sources.json_arrays import array_records

LISTINGS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_modalidade", T.LongType()),
    T.StructField("status", T.LongType()),
    T.StructField("cidade", T.StringType()),
    T.StructField("bairro", T.StringType()),
    T.StructField("titulo", T.StringType()),
    T.StructField("descricao", T.StringType()),
    T.StructField("preco", T.DoubleType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("quartos", T.LongType()),
    T.StructField("caracteristicas", T.ArrayType(T.StringType())),
    T.StructField("endereco", T.StructType([
        T.StructField("logradouro", T.StringType()),
        T.StructField("numero", T.StringType()),
        T.StructField("cep", T.StringType()),
    ])),
    T.StructField("codigo_externo", T.StringType()),
    T.StructField("marcador_teste", T.StringType()),
    T.StructField("observacao", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("uf", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

KEY_VECTORS_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("encoder_id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("stored_at", T.TimestampType()),
])

TEXT_VECTORS_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("encoder_id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "property_listings": LISTINGS_SCHEMA,
    "municipality_payloads": PAYLOADS_SCHEMA,
    "neighborhood_pages": PAGES_SCHEMA,
    "key_vectors": KEY_VECTORS_SCHEMA,
    "text_vectors": TEXT_VECTORS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table inside a data folder (``<dir>/<name>.parquet``)."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_listings")


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipality_payloads")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "neighborhood_pages")


def read_key_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_vectors")


def read_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_vectors")


def read_records(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 **options: str) -> DataFrame:
    """Read a record table in any file format Spark supports, against a declared schema.

    JSON Lines, CSV and Parquet split across executors; for a single JSON array file use
    ``read_json_array_records`` or ``json_arrays.import_array``, which split it too.
    """
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def read_json_array_records(spark: SparkSession, path: str, schema: T.StructType,
                            position: str = "row_id") -> DataFrame:
    """Records of a JSON file holding one array of objects, with their array position as
    ``position`` (the record's identity), read against a declared schema. Many tasks read one file."""
    fields = [f for f in schema.fields if f.name != position]
    parsed = array_records(spark, path).select(F.col("position").alias(position), F.from_json("record", T.StructType(fields)).alias("_record"))
    return parsed.select(position, *[F.col(f"_record.{f.name}").alias(f.name) for f in fields])
