"""Dictionary files in JSON-object form, CSV results, and the batched encoder path."""

from __future__ import annotations

import json
import os

import numpy as np

from toponorm.functions.encoders import embed_texts
from toponorm.operators.cleaning import cast_to_text
from toponorm.sources import files, store


def test_read_dictionary_keeps_file_order(spark, scratch):
    path = os.path.join(scratch, "cities.json")
    entries = {"uberaba": "Uberaba", "sao paulo": "São Paulo", "ipira": "Ipirá", "abaete": "Abaeté"}
    with open(path, "w", encoding="utf-8") as handle:
        json.dump(entries, handle, ensure_ascii=False, indent=2)
    rows = files.read_dictionary(spark, path).orderBy("ord").collect()
    assert [(r.key, r.value, r.ord) for r in rows] == [(k, v, i) for i, (k, v) in enumerate(entries.items())]


def test_csv_results_flatten_nested_columns(spark, scratch):
    df = spark.createDataFrame([(2, ["a", "b"], "x"), (1, None, "y")], "row_id long, tags array<string>, city string")
    location = os.path.join(scratch, "out")
    batch = files.write_results(df.select("city", "tags", "row_id"), location, "csv")
    back = spark.read.option("header", "true").csv(batch)
    assert back.columns == ["row_id", "city", "tags"]
    assert {r.row_id: r.tags for r in back.collect()} == {"2": '["a","b"]', "1": None}
    assert store.committed_batches(spark, location) == [batch]


def test_embed_texts_batches_and_keeps_nulls(spark):
    # Defined here so that it travels to the workers by value.
    class CountingEncoder:
        """A stand-in encoder for the test: the vector of a text is (length, vowels)."""

        encoder_id = "counting"

        def encode(self, texts):
            assert len(texts) <= 3
            return np.array([[len(t), sum(c in "aeiou" for c in t)] for t in texts], dtype=np.float64)

    df = spark.createDataFrame([(t,) for t in ["abc", None, "", "aeiou", "xyz", "a"]], "text string")
    got = {r.text: r.embedding for r in embed_texts(df, "text", CountingEncoder(), batch_size=3).collect()}
    assert got == {"abc": [3.0, 1.0], None: None, "": [0.0, 0.0], "aeiou": [5.0, 5.0], "xyz": [3.0, 0.0],
                   "a": [1.0, 1.0]}


def test_cast_to_text(spark):
    df = spark.createDataFrame([(1, 2.5), (None, None)], "a long, b double")
    assert [tuple(r) for r in cast_to_text(df, ["a", "b"]).collect()] == [("1", "2.5"), (None, None)]


def test_read_records_with_declared_schema(spark, scratch):
    from toponorm.sources import tables

    path = os.path.join(scratch, "listings.jsonl")
    # Made-up listing records for the test, one with an extra field and one with a missing one.
    lines = [{"row_id": 0, "id": 5, "cidade": "Uberaba", "extra": 1}, {"row_id": 1, "bairro": "Centro"}]
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(json.dumps(line) for line in lines))
    df = tables.read_records(spark, path, tables.LISTINGS_SCHEMA, fmt="json")
    assert df.columns == tables.LISTINGS_SCHEMA.names
    assert [(r.row_id, r.id, r.cidade, r.bairro) for r in df.orderBy("row_id").collect()] == \
        [(0, 5, "Uberaba", None), (1, None, None, "Centro")]


def test_read_json_array_records_numbers_rows(spark, scratch):
    from toponorm.sources import tables

    path = os.path.join(scratch, "export.json")
    # A made-up export for the test: one JSON array, with a missing field and an extra one.
    records = [{"id": 7, "cidade": "Uberaba", "bairro": "Centro"}, {"id": 8, "cidade": "Pibu"},
               {"id": 9, "cidade": "Gata", "extra": True}]
    with open(path, "w", encoding="utf-8") as handle:
        json.dump(records, handle, indent=2)
    df = tables.read_json_array_records(spark, path, tables.LISTINGS_SCHEMA)
    assert df.columns == tables.LISTINGS_SCHEMA.names
    assert [(r.row_id, r.id, r.cidade, r.bairro) for r in df.orderBy("row_id").collect()] == \
        [(0, 7, "Uberaba", "Centro"), (1, 8, "Pibu", None), (2, 9, "Gata", None)]
