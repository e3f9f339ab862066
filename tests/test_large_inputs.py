"""Results that must not depend on size or on odd bodies: large candidate sets, null keys,
long page runs and incomplete JSON. All rows are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from toponorm.functions.html_cards import read_cards
from toponorm.functions.trigram import trigram_vector_py
from toponorm.functions.encoders import TrigramEncoder
from toponorm.operators import crawl
from toponorm.operators.approximate import approx_nearest
from toponorm.operators.cleaning import clean_records
from toponorm.operators.joins import lookup_join, release_reused
from toponorm.operators.nearest import nearest
from toponorm.sources.payloads import bad_payloads, gazetteer_records
from toponorm.sources.tables import read_listings

VECTOR = "embedding array<double>"


def test_blocked_join_equals_broadcast(spark):
    cands = spark.createDataFrame([(f"k{i}", [float(i), float(i % 7)]) for i in range(40)], f"key string, {VECTOR}")
    queries = spark.createDataFrame([("a", [3.2, 3.0]), ("b", None), ("c", [90.0, 1.0]), ("d", [1.0])], f"text string, {VECTOR}")
    rows = [sorted(map(str, nearest(queries, cands, query_cols=["text"], strategy=how, cell_rows=3).collect()))
            for how in ("broadcast", "blocked")]
    assert rows[0] == rows[1] and len(rows[0]) == 4
    broken = cands.unionByName(spark.createDataFrame([("null", None)], cands.schema))
    for how in ("broadcast", "blocked"):
        with pytest.raises(Exception, match="candidate vectors must be non-null"):
            nearest(queries, broken, query_cols=["text"], strategy=how).collect()


def test_blocked_join_encodes_like_broadcast(spark):
    words = spark.createDataFrame([(w,) for w in ("campinas", "santos", "sao paulo", "itu")], "text string")
    keys = words.select(F.col("text").alias("key"), F.col("text").alias("embedding"))
    encode = trigram_vector_py
    rows = [sorted(map(str, nearest(words, keys, query_cols=["text"], query_vector="text", strategy=how, cell_rows=2,
                                    query_encoder=encode, candidate_encoder=encode).select("text", "key").collect()))
            for how in ("broadcast", "blocked")]
    assert rows[0] == rows[1]
    assert len(TrigramEncoder().encode(["itu"])[0]) == 256


def test_index_answers_are_exact(spark):
    cands = spark.range(400).select(F.concat(F.lit("k"), "id").alias("key"),
                                    F.array(F.sin("id") * 9, F.cos(F.col("id") * 3) * 9).alias("embedding"))
    queries = spark.range(60).select(F.col("id").cast("string").alias("text"),
                                     F.array(F.cos("id") * 9, F.sin(F.col("id") * 5) * 9).alias("embedding"))
    exact = nearest(queries, cands, query_cols=["text"]).select("text", "key")
    found = approx_nearest(queries, cands, query_cols=["text"], strategy="index").select("text", "key")
    assert sorted(exact.collect()) == sorted(found.collect())


def test_null_keys_beyond_the_broadcast_limit(spark):
    big = spark.range(600).select("id", F.when(F.col("id") % 2 == 0, F.concat(F.lit("k"), F.col("id") % 5)).alias("name"))
    small = spark.createDataFrame([(f"k{i}", i) for i in range(4)], "name string, value int")
    want = sorted(map(str, lookup_join(big, small, "name").select("id", "name", "value").collect()))
    got = lookup_join(big, small, "name", limit=1).select("id", "name", "value")
    assert sorted(map(str, got.collect())) == want and len(want) == 600
    release_reused()


def test_only_whole_arrays_feed_the_dictionary(spark):
    one = '[{"id": 1, "nome": "A", "nome": "B"}]'
    bodies = [one, one + " xyz", one + '{"error": 1}', one + one, one + "," + one, '{"id": 1}', "", None, "[]", one[:-1]]
    df = spark.createDataFrame([(i, "MG", 200, b) for i, b in enumerate(bodies)],
                               "fetch_id long, uf string, http_status int, payload string")
    assert [r.fetch_id for r in gazetteer_records(df).collect()] == [0]
    assert sorted(r.fetch_id for r in bad_payloads(df).collect()) == [1, 2, 3, 4, 5, 6, 7, 9]
    assert json.loads(one)[0]["id"] == 1


def test_card_inside_a_card():
    page = '<div class="card-header"><div class="card-header"><strong>Centro</strong></div><strong>Outro</strong></div>'
    assert read_cards(page) == ["Centro", "Centro"]


def test_retry_list_reads_past_page_40(spark):
    pages = spark.range(1, 52).select(F.lit("itu").alias("slug"), F.col("id").cast("int").alias("page"),
                                      F.when(F.col("id") < 51, 20).otherwise(0).alias("n_cards"),
                                      F.when(F.col("id") == 45, "truncated").alias("problem"))
    slugs = spark.createDataFrame([("itu",)], "slug string")
    rows = crawl.retry_list(slugs, pages, None, "https://bairros.example.test/mg/{slug}/bairros/{page}/").collect()
    assert [(r.page, r.reason) for r in rows] == [(45, "truncated")]


def test_cleaning_reads_only_what_it_returns(spark, sf0001):
    plan = (clean_records(read_listings(spark, sf0001)).select("row_id", "cidade")
            ._jdf.queryExecution().executedPlan().toString())
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "descricao" not in schema and "titulo" not in schema
