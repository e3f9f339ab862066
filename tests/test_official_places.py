"""Municipality codes, neighborhoods within their city and the page limit, against plain Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import numpy as np
import pytest

from tests.test_jobs_brute_force import nearest_py, pages_py, table, title_py
from toponorm.functions.text import fold_text
from toponorm.plans import crawl_jobs, matching_jobs, places


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def stored(data_dir, kind):
    return {r["key"]: np.array(r["embedding"], float) for r in table(data_dir, "key_vectors")
            if r["kind"] == kind and r["encoder_id"] == "enc_v2"}


class Matcher:
    """Nearest of some keys for the texts that have a vector, each text once."""

    def __init__(self, data_dir, vectors):
        self.texts = {r["text"]: np.array(r["embedding"], float) for r in table(data_dir, "text_vectors")
                      if r["encoder_id"] == "enc_v2"}
        self.keys = sorted(vectors)
        self.matrix = np.stack([vectors[k] for k in self.keys]) if vectors else None
        self.found = {}

    def __call__(self, text):
        if not text or text not in self.texts or not self.keys:
            return None
        if text not in self.found:
            self.found[text] = nearest_py(self.texts[text], self.keys, self.matrix)
        return self.found[text]


def test_page_limit_report(spark, data_dir):
    _, runs = pages_py(data_dir)
    for limit in (1, 2):
        want = {}
        for slug, run in runs.items():
            if len(run) >= limit:
                seen = {n for page, cards in run if page <= limit for n in cards}
                lost = {n for page, cards in run if page > limit for n in cards if n} - seen
                want[slug] = (len(run) - limit, sorted(lost))
        got = {r.slug: (r.cut_pages, r.lost_names) for r in crawl_jobs.page_limit_report(spark, data_dir, limit).collect()}
        assert got == want


def test_attach_municipality_codes(spark, data_dir):
    last = {}
    for p in sorted(table(data_dir, "municipality_payloads"), key=lambda r: r["fetch_id"]):
        try:
            body = json.loads(p["payload"] or "") if p["http_status"] == 200 else None
        except ValueError:
            continue
        for item in body if isinstance(body, list) else []:
            if isinstance(item, dict) and isinstance(item.get("nome"), str) and item.get("id") is not None:
                last[item["id"]] = (fold_text(item["nome"]), item["microrregiao"]["mesorregiao"]["UF"]["sigla"])
    by_key = defaultdict(list)
    for code, (key, _) in sorted(last.items()):
        by_key[key].append(code)
    match = Matcher(data_dir, {k: v for k, v in stored(data_dir, "cidade").items() if k in by_key})
    want = {}
    for row in table(data_dir, "property_listings"):
        if row["id"] not in (0, 1, 14, 15) and row["cidade"]:
            key = match(row["cidade"])
            codes = by_key.get(key, [])
            only = (codes[0], last[codes[0]][1]) if len(codes) == 1 else (None, None)
            want[row["row_id"]] = (key, *only, codes)
    rows = matching_jobs.attach_municipality_codes(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {r.row_id: (r.key, r.municipio_id, r.uf, r.candidates) for r in rows} == want


def test_neighborhoods_and_their_cities(spark, data_dir):
    _, runs = pages_py(data_dir)
    published = {slug: {n for _, cards in run for n in cards if n is not None} for slug, run in runs.items()}
    hoods = stored(data_dir, "bairro")
    city, anywhere = Matcher(data_dir, stored(data_dir, "cidade")), Matcher(data_dir, hoods)
    within = {}
    want, mismatches = {}, {}
    for row in table(data_dir, "property_listings"):
        key = city(row["cidade"])
        slug = key and key.replace(" ", "-")
        if slug not in within:
            within[slug] = Matcher(data_dir, {n: hoods[n] for n in published.get(slug, ()) if n in hoods})
        want[row["row_id"]] = (key, row["bairro"], within[slug](row["bairro"]))
        name = anywhere(row["bairro"])
        slugs = sorted(s for s, names in published.items() if name in names)
        if key and name and slugs and slug not in slugs:
            mismatches[row["row_id"]] = (title_py(key), name, slugs)
    rows = places.neighborhoods_within_city(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {r.row_id: (r.city_key, r.bairro, r.bairro_estimado) for r in rows} == want
    rows = places.neighborhood_city_mismatch(spark, data_dir).collect()
    assert {r.row_id: (r.cidade_estimada, r.bairro_estimado, r.published_slugs) for r in rows} == mismatches
