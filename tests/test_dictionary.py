"""Payload parsing, the keyed dictionary (last value, first position) and exact lookup."""

from __future__ import annotations

import json

from toponorm.operators import dictionary
from toponorm.sources import payloads, tables


# Made-up municipality records and payloads for the test, with truncated and error bodies.
def record(i, nome, uf="MG"):
    return {"id": i, "nome": nome, "microrregiao": {"id": 1, "nome": "m", "mesorregiao": {"id": 2, "UF": {"sigla": uf}}}}


def payload_frame(spark, rows):
    return spark.createDataFrame(rows, tables.PAYLOADS_SCHEMA)


def test_usable_payloads_and_records(spark):
    good = json.dumps([record(1, "Ipirá"), record(2, "Uberaba"), 5, {"nome": 7}, record(3, "Ipira")], ensure_ascii=False)
    rows = [
        (1, "MG", None, 200, good),
        (2, "MG", None, 200, good[:40]),                      # cut short
        (3, "BA", None, 503, '{"message": "Service Unavailable"}'),
        (4, "BA", None, 200, '{"message": "not a list"}'),
        (5, "SP", None, 200, None),
        (6, "SP", None, 200, "  [ ]  "),
    ]
    df = payload_frame(spark, rows)
    bad = {r.fetch_id: r.reason for r in payloads.bad_payloads(df).collect()}
    assert bad == {2: "not_json_array", 3: "http_status", 4: "not_json_array", 5: "not_json_array"}
    names = [(r.fetch_id, r.pos, r.nome, r.uf) for r in payloads.gazetteer_names(df).orderBy("fetch_id", "pos").collect()]
    assert names == [(1, 0, "Ipirá", "MG"), (1, 1, "Uberaba", "MG"), (1, 3, None, None), (1, 4, "Ipira", "MG")]


def test_dictionary_last_value_first_position(spark):
    good = json.dumps([record(1, "Ipirá"), record(2, "Uberaba"), record(3, "Ipira")], ensure_ascii=False)
    again = json.dumps([record(4, "Uberaba")], ensure_ascii=False)
    df = payload_frame(spark, [(1, "MG", None, 200, good), (2, "MG", None, 200, again)])
    for shuffled in (df, df.repartition(4)):
        rows = {r.key: (r.value, r.ord_fetch_id, r.ord_pos) for r in dictionary.city_dictionary(shuffled).collect()}
        assert rows == {"ipira": ("Ipira", 1, 0), "uberaba": ("Uberaba", 1, 1)}


def test_lookup_with_fallback(spark):
    d = spark.createDataFrame([("sao paulo", "São Paulo")], "key string, value string")
    df = spark.createDataFrame([(1, "Sao Paulo "), (2, "Atlantis"), (3, None), (4, "São Paulo")], "row_id long, cidade string")
    out = {r.row_id: (r.restored, r.hit) for r in
           dictionary.lookup_with_fallback(df, "cidade", d, "restored", hit_column="hit").collect()}
    assert out == {1: ("São Paulo", True), 2: ("atlantis", False), 3: (None, False), 4: ("são paulo", False)}


def test_first_seen(spark):
    df = spark.createDataFrame([(3, "a"), (1, "b"), (2, "a"), (4, None)], "row_id long, cidade string")
    out = {r.cidade: (r.first_row_id, r.n_rows) for r in dictionary.first_seen(df, "cidade").collect()}
    assert out == {"a": (2, 2), "b": (1, 1)}


def test_dictionary_changes_between_downloads(spark):
    from toponorm.plans.dictionary_jobs import dictionary_changes

    first = json.dumps([record(1, "Ipirá"), record(2, "Uberaba"), record(3, "Abaeté")], ensure_ascii=False)
    second = json.dumps([record(1, "Ipira"), record(2, "Uberaba"), record(4, "Araxá")], ensure_ascii=False)
    other = json.dumps([record(5, "Salvador", "BA")], ensure_ascii=False)
    df = payload_frame(spark, [(1, "MG", None, 200, first), (2, "MG", None, 503, "{}"), (3, "MG", None, 200, second),
                               (4, "BA", None, 200, other), (5, "BA", None, 200, other[:10])])
    got = sorted(tuple(r) for r in dictionary_changes(df).collect())
    assert got == [("MG", "abaete", "dropped", "Abaeté", None, 1, 3), ("MG", "araxa", "added", None, "Araxá", 1, 3),
                   ("MG", "ipira", "respelled", "Ipirá", "Ipira", 1, 3)]
