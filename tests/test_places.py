"""The whole normalization job with the trigram encoder, against a plain-Python version."""

from __future__ import annotations

import math
import os

import numpy as np

from tests.test_jobs_brute_force import dictionary_py, nearest_py, pages_py, table, title_py
from toponorm.functions.trigram import trigram_vector_py
from toponorm.plans import places

TEST_IDS = {0, 1, 14, 15}


def empty(row):
    return all(v is None or (isinstance(v, float) and math.isnan(v)) for k, v in row.items() if k != "row_id")


def test_normalize_places_trigram(spark, sf001, scratch):
    rows = table(sf001, "property_listings")
    kept = [r for r in rows if r["id"] not in TEST_IDS and not empty(r) and r["cidade"] not in (None, "")]
    d = dictionary_py(sf001)
    keys = sorted(d, key=lambda k: d[k][1])
    city_matrix = np.stack([trigram_vector_py(k) for k in keys])
    estimate = {}
    for r in kept:
        if r["cidade"] not in estimate:
            estimate[r["cidade"]] = title_py(nearest_py(trigram_vector_py(r["cidade"]), keys, city_matrix))
    first_row = {}
    for r in sorted(kept, key=lambda r: r["row_id"]):
        first_row.setdefault(estimate[r["cidade"]], r["row_id"])
    _, runs = pages_py(sf001)
    published = set()
    for city in sorted(first_row, key=first_row.get):
        for _, cards in runs.get(city.lower().replace(" ", "-"), []):
            published |= {c for c in cards if c is not None}
    hood_keys = sorted(published)
    hood_matrix = np.stack([trigram_vector_py(k) for k in hood_keys])

    result = places.normalize_places_trigram(
        spark, sf001, output=os.path.join(scratch, "out"), city_dictionary_location=os.path.join(scratch, "cities"),
        neighborhood_dictionary_location=os.path.join(scratch, "hoods"))
    got = {r.row_id: (r.cidade_estimada, r.bairro_estimado) for r in result.collect()}
    assert result.columns[0] == "row_id" and result.columns[-2:] == ["cidade_estimada", "bairro_estimado"]
    assert "codigo_externo" not in result.columns
    assert set(got) == {r["row_id"] for r in kept}
    for r in kept:
        lookup = estimate[r["cidade"]].lower().rstrip()
        city = d[lookup][0] if lookup in d else lookup
        hood = None
        if r["bairro"] not in (None, ""):
            hood = nearest_py(trigram_vector_py(r["bairro"]), hood_keys, hood_matrix)
        assert got[r["row_id"]] == (city, hood), r["row_id"]


def test_normalize_places_stores_embedded_keys_once(spark, sf0001, scratch):
    from toponorm.functions.trigram import trigram_vector_py as encode_one
    from toponorm.sources import store

    # A stand-in sentence model for the test; defined here so that it travels by value.
    class StandInModel:
        encoder_id = "stand_in"

        def encode(self, texts):
            return np.stack([encode_one(t) for t in texts])

    locations = {name: os.path.join(scratch, name) for name in ("out", "cities", "hoods", "keys")}

    def run():
        return sorted(map(tuple, places.normalize_places(
            spark, sf0001, encoder=StandInModel(), output=locations["out"],
            city_dictionary_location=locations["cities"], neighborhood_dictionary_location=locations["hoods"],
            key_store_location=locations["keys"]).select("row_id", "cidade_estimada", "bairro_estimado").collect()))

    first = run()
    assert len(store.committed_batches(spark, locations["keys"])) == 2      # city keys, then neighborhood keys
    second = run()
    assert len(store.committed_batches(spark, locations["keys"])) == 2
    assert first == second
    assert all(city is not None for _, city, _ in first)
