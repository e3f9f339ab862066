"""Municipality list downloads: which payloads are usable, and their records.

A payload is usable when its HTTP status is 200 and its whole body parses as a JSON
array. Bodies are parsed once into Spark's VARIANT type (``try_parse_json`` gives null
for a body that is cut short), the array is exploded with its positions, and each
element that is a JSON object is read against the declared record fields below.
Error bodies (a JSON object) and truncated downloads are set aside whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared record fields of a municipality object: output column -> (JSON path, type).
RECORD_FIELDS = {
    "municipio_id": ("$.id", "bigint"),
    "nome": ("$.nome", "string"),
    "microrregiao_id": ("$.microrregiao.id", "bigint"),
    "microrregiao": ("$.microrregiao.nome", "string"),
    "mesorregiao_id": ("$.microrregiao.mesorregiao.id", "bigint"),
    "uf": ("$.microrregiao.mesorregiao.UF.sigla", "string"),
    "regiao": ("$.microrregiao.mesorregiao.UF.regiao.sigla", "string"),
}


def _body(payloads: DataFrame) -> Column:
    """The payload as one JSON value, or null. The parser ignores what follows a value, so the
    body is parsed as the only element of a list; fields that an object repeats are allowed."""
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(listed) == 1, F.try_element_at(listed, F.lit(1)))


def _is_array(body: Column) -> Column:
    return F.coalesce(F.schema_of_variant(body).startswith("ARRAY"), F.lit(False))


def payload_problem(payloads: DataFrame) -> Column:
    """Why a payload cannot feed the dictionary ('http_status' or 'not_json_array'), or null."""
    body = _body(payloads)
    return (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_status"))
            .when(~_is_array(body), F.lit("not_json_array")))


def bad_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows that are not usable, with ``fetch_id``, ``uf``, ``http_status`` and ``reason``."""
    return (payloads.select("fetch_id", "uf", "http_status", payload_problem(payloads).alias("reason"))
            .where(F.col("reason").isNotNull()))


def _typed_string(element: Column, path: str) -> Column:
    # Only a JSON string counts as text: numbers or objects at the path give null.
    value = F.variant_get(element, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def gazetteer_records(payloads: DataFrame) -> DataFrame:
    """One row per object of every usable payload, in download order.

    Columns: ``fetch_id``, ``pos`` (0-based array position) and the declared record
    fields. Repeated downloads give repeated records under their own ``fetch_id``.
    """
    body = _body(payloads)
    usable = (payloads.where((F.col("http_status") == 200))
              .select("fetch_id", body.alias("body"))
              .where(_is_array(F.col("body"))))
    elements = usable.select("fetch_id", F.posexplode(F.variant_get("body", "$", "array<variant>")).alias("pos", "element"))
    objects = elements.where(F.schema_of_variant("element").startswith("OBJECT"))
    fields = {}
    for name, (path, dtype) in RECORD_FIELDS.items():
        if dtype == "string":
            fields[name] = _typed_string(F.col("element"), path)
        else:
            fields[name] = F.try_variant_get(F.col("element"), path, dtype)
    return objects.select("fetch_id", F.col("pos").cast("int").alias("pos"), *[v.alias(k) for k, v in fields.items()])


def gazetteer_names(payloads: DataFrame) -> DataFrame:
    """Municipalities of the usable payloads: ``fetch_id, pos, municipio_id, nome, uf``."""
    return gazetteer_records(payloads).select("fetch_id", "pos", "municipio_id", "nome", "uf")
