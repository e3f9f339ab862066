"""Jobs without reference SQL, against plain-Python versions computed from the raw tables."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from toponorm.functions.html_cards import read_cards
from toponorm.functions.text import fold_text, transliterate_text
from toponorm.functions.trigram import trigram_vector_py
from toponorm.plans import crawl_jobs, text_jobs, trigram_jobs

TEMPLATE_RE = re.compile(r"^https://bairros\.example\.test/mg/([^/]+)/bairros/([0-9]+)/$")


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def dictionary_py(data_dir):
    records = []
    for p in sorted(table(data_dir, "municipality_payloads"), key=lambda r: r["fetch_id"]):
        if p["http_status"] != 200 or p["payload"] is None:
            continue
        try:
            body = json.loads(p["payload"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for pos, element in enumerate(body):
            if isinstance(element, dict) and isinstance(element.get("nome"), str):
                records.append((p["fetch_id"], pos, element["nome"]))
    out = {}
    for fetch_id, pos, nome in records:
        key = fold_text(nome)
        if key in out:
            out[key] = (nome, out[key][1])
        else:
            out[key] = (nome, (fetch_id, pos))
    return out


def title_py(text):
    out, prev_letter = [], False
    for ch in text:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def nearest_py(query, keys, matrix):
    d = np.sqrt(((matrix - query) ** 2).sum(axis=1))
    best = min(range(len(keys)), key=lambda i: (round(float(d[i]), 9), i))
    return keys[best]


def pages_py(data_dir):
    latest = {}
    for row in table(data_dir, "neighborhood_pages"):
        if row["url"] not in latest or row["fetched_at"] > latest[row["url"]]["fetched_at"]:
            latest[row["url"]] = row
    by_slug = {}
    for url, row in latest.items():
        m = TEMPLATE_RE.match(url)
        if m:
            by_slug.setdefault(m.group(1), {})[int(m.group(2))] = read_cards(row["html"]) or []
    runs = {}
    for slug, pages in by_slug.items():
        k = 1
        while pages.get(k):
            k += 1
        runs[slug] = [(n, pages[n]) for n in range(1, k)]
    return by_slug, runs


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_fold_title_slug_of_city_values(spark, data_dir):
    values = {r["cidade"] for r in table(data_dir, "property_listings") if r["cidade"] is not None}
    folded = {r.value: r.folded for r in text_jobs.fold_key(spark, data_dir).collect()}
    titled = {r.value: r.titled for r in text_jobs.ascii_title(spark, data_dir).collect()}
    slugs = {r.value: r.slug for r in text_jobs.slugify(spark, data_dir).collect()}
    assert set(folded) == values
    for v in values:
        assert folded[v] == fold_text(v)
        assert titled[v] == title_py(transliterate_text(v))
        assert slugs[v] == transliterate_text(v).lower().replace(" ", "-")


def test_normalize_cities_trigram(spark, data_dir):
    d = dictionary_py(data_dir)
    keys = sorted(d, key=lambda k: d[k][1])
    matrix = np.stack([trigram_vector_py(k) for k in keys])
    got = {r.row_id: (r.cidade_estimada, r.cidade_final) for r in
           trigram_jobs.normalize_cities_trigram(spark, data_dir).collect()}
    rows = table(data_dir, "property_listings")
    assert len(got) == len(rows)
    cache = {}
    for row in rows:
        city = row["cidade"]
        if city is None or city == "":
            assert got[row["row_id"]] == (None, None)
            continue
        if city not in cache:
            key = nearest_py(trigram_vector_py(city), keys, matrix)
            estimate = title_py(key)
            lookup = estimate.lower().rstrip()
            cache[city] = (estimate, d[lookup][0] if lookup in d else lookup)
        assert got[row["row_id"]] == cache[city], city


def test_crawl_jobs(spark, data_dir):
    by_slug, runs = pages_py(data_dir)
    readable = sorted((s, n, len(cards)) for s, run in runs.items() for n, cards in run)
    got = sorted((r.slug, r.page, r.n_cards) for r in crawl_jobs.until_first_empty_page(spark, data_dir).collect())
    assert got == readable
    coverage = {r.slug: (r.read_pages, r.end_kind, r.beyond_pages, r.names, r.fetches, r.not_ok) for r in
                crawl_jobs.crawl_coverage(spark, data_dir).collect()}
    fetches, not_ok = {}, {}
    for row in table(data_dir, "neighborhood_pages"):
        m = TEMPLATE_RE.match(row["url"])
        if m:
            fetches[m.group(1)] = fetches.get(m.group(1), 0) + 1
            not_ok[m.group(1)] = not_ok.get(m.group(1), 0) + (row["http_status"] != 200)
    assert set(coverage) == set(by_slug)
    for slug, pages in by_slug.items():
        k = len(runs[slug]) + 1
        names = sum(1 for _, cards in runs[slug] for c in cards if c)
        want = (k - 1, "empty" if k in pages else "missing", sum(1 for n in pages if n > k), names,
                fetches[slug], not_ok[slug])
        assert coverage[slug] == want, slug


def test_neighborhood_dictionary(spark, data_dir):
    d = dictionary_py(data_dir)
    _, runs = pages_py(data_dir)
    order = sorted(d, key=lambda k: d[k][1])
    want = {}
    for key in order:
        slug = key.replace(" ", "-")
        city = title_py(key)
        for page, cards in runs.get(slug, []):
            for card, name in enumerate(cards):
                if name is None:
                    continue
                first = want[name][1:] if name in want else (city, page, card)
                want[name] = (city, *first)
    got = {r.key: (r.value, r.first_city, r.first_page, r.first_card) for r in
           crawl_jobs.build_neighborhood_dictionary(spark, data_dir).collect()}
    assert got == want


def test_neighborhood_dictionary_conflicts(spark, data_dir):
    d = dictionary_py(data_dir)
    _, runs = pages_py(data_dir)
    cities = {}
    for key in sorted(d, key=lambda k: d[k][1]):
        for _, cards in runs.get(key.replace(" ", "-"), []):
            for name in cards:
                if name is not None:
                    cities.setdefault(name, []).append(title_py(key))
    want = {n: (c[-1], c[0], len(set(c))) for n, c in cities.items() if c[-1] != c[0]}
    got = {r.key: (r.value, r.first_city, r.n_cities) for r in
           crawl_jobs.neighborhood_dictionary_conflicts(spark, data_dir).collect()}
    assert got == want
