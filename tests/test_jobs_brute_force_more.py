"""More jobs without reference SQL, against plain-Python versions from the raw tables."""

from __future__ import annotations

import collections
import math
import os
import unicodedata

import numpy as np
import pytest

from tests.test_jobs_brute_force import dictionary_py, nearest_py, pages_py, table
from toponorm.functions.html_cards import read_cards
from toponorm.functions.text import fold_text
from toponorm.functions.trigram import trigram_vector_py
from toponorm.plans import crawl_jobs, dictionary_jobs, text_jobs, trigram_jobs


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_extract_names_and_homonyms(spark, data_dir):
    latest = {}
    for row in table(data_dir, "neighborhood_pages"):
        if row["url"] not in latest or row["fetched_at"] > latest[row["url"]]["fetched_at"]:
            latest[row["url"]] = row
    want = sorted((url, i, name) for url, row in latest.items() for i, name in enumerate(read_cards(row["html"]) or []))
    got = sorted((r.url, r.card, r.name) for r in crawl_jobs.extract_neighborhood_names(spark, data_dir).collect())
    assert got == want
    _, runs = pages_py(data_dir)
    slugs = collections.defaultdict(set)
    for slug, run in runs.items():
        for _, cards in run:
            for name in cards:
                if name is not None:
                    slugs[name].add(slug)
    want_h = {n: sorted(s) for n, s in slugs.items() if len(s) >= 2}
    got_h = {r.name: list(r.slugs) for r in crawl_jobs.neighborhood_homonyms(spark, data_dir).collect()}
    assert got_h == want_h


def test_crawl_frontier(spark, data_dir):
    by_slug, _ = pages_py(data_dir)
    want = []
    for key in dictionary_py(data_dir):
        slug = key.replace(" ", "-")
        pages = by_slug.get(slug, {})
        for n in range(1, 41):
            found = n in pages
            cards = len(pages[n]) if found else 0
            want.append((slug, n, found, cards))
            if cards == 0:
                break
    got = sorted((r.slug, r.page, r.found, r.n_cards) for r in crawl_jobs.crawl_frontier(spark, data_dir).collect())
    assert got == sorted(set(want))


def test_validate_and_refresh_key_vectors(spark, data_dir, scratch):
    rows = table(data_dir, "key_vectors")
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["kind"], r["key"], r["encoder_id"])].append(r["embedding"])
    widths = {"enc_v2": 64, "enc_v1": 32}
    want = set()
    for (kind, key, enc), vecs in groups.items():
        problems = set()
        for v in vecs:
            arr = np.asarray(v, dtype=np.float64)
            if enc in widths and len(arr) != widths[enc]:
                problems.add("width")
            if not np.all(np.isfinite(arr)):
                problems.add("not_finite")
            length = math.sqrt(float(np.dot(arr, arr)))
            if not math.isnan(length) and abs(length - 1) > 0.001 and np.any(arr != 0):
                problems.add("length")
        if len(vecs) > 1:
            problems.add("repeated")
        if enc not in widths:
            problems.add("unknown_encoder")
        want |= {(kind, key, enc, p, len(vecs)) for p in problems}
    got = {tuple(r) for r in dictionary_jobs.validate_key_vectors(spark, data_dir).collect()}
    assert got == want

    keys = set(dictionary_py(data_dir))
    cached = {r["key"] for r in rows if r["kind"] == "cidade" and r["encoder_id"] == "trigram256"}
    appended = dictionary_jobs.refresh_key_vectors(spark, data_dir, os.path.join(scratch, "store")).collect()
    assert {r.key for r in appended} == keys - cached
    for r in appended:
        assert r.kind == "cidade" and r.encoder_id == "trigram256"
        assert np.allclose(r.embedding, trigram_vector_py(r.key))
    assert dictionary_jobs.refresh_key_vectors(spark, data_dir, os.path.join(scratch, "store")).count() == 0


def test_embed_text_trigram(spark, data_dir):
    values = {v for r in table(data_dir, "property_listings") for v in (r["cidade"], r["bairro"]) if v}
    got = {r.text: r.embedding for r in trigram_jobs.embed_text_trigram(spark, data_dir).collect()}
    assert set(got) == values
    for text_value, vec in got.items():
        assert np.allclose(vec, trigram_vector_py(text_value), atol=1e-12)


def test_normalize_neighborhoods_trigram(spark, data_dir):
    _, runs = pages_py(data_dir)
    first = {}
    for slug in sorted(runs):
        for page, cards in runs[slug]:
            for card, name in enumerate(cards):
                if name is not None and name not in first:
                    first[name] = (slug, page, card)
    keys = sorted(first, key=lambda n: first[n])
    matrix = np.stack([trigram_vector_py(k) for k in keys])
    got = {r.row_id: r.bairro_estimado for r in trigram_jobs.normalize_neighborhoods_trigram(spark, data_dir).collect()}
    cache = {}
    for row in table(data_dir, "property_listings"):
        value = row["bairro"]
        if not value:
            assert got[row["row_id"]] is None
            continue
        if value not in cache:
            cache[value] = nearest_py(trigram_vector_py(value), keys, matrix)
        assert got[row["row_id"]] == cache[value]


def test_match_recovery_rate(spark, data_dir):
    d = dictionary_py(data_dir)
    keys = sorted(d, key=lambda k: d[k][1])
    matrix = np.stack([trigram_vector_py(k) for k in keys])
    probes = {
        "upper": lambda v: v.upper(),
        "no_accents": lambda v: "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c)),
        "drop_last": lambda v: v[:-1],
        "suffix": lambda v: v + " - MG",
    }
    want = {}
    for kind, corrupt in probes.items():
        hits = sum(nearest_py(trigram_vector_py(corrupt(d[k][0])), keys, matrix) == k for k in keys)
        want[kind] = (len(keys), hits)
    got = {r.kind: (r.n_probes, r.n_recovered) for r in trigram_jobs.match_recovery_rate(spark, data_dir).collect()}
    assert got == want


def test_spellings_per_key_and_top_values(spark, data_dir):
    rows = [r["cidade"] for r in table(data_dir, "property_listings") if r["cidade"] is not None]
    per_key = collections.defaultdict(collections.Counter)
    for v in rows:
        per_key[fold_text(v).strip()][v] += 1
    want = {k: (sum(c.values()), len(c)) for k, c in per_key.items()}
    got = {r.key: (r.n_rows, r.n_spellings) for r in text_jobs.approx_spellings_per_key(spark, data_dir).collect()}
    assert got == want
    counts = collections.Counter(rows)
    n = len(rows)
    top = {r.cidade: r.n_rows for r in text_jobs.approx_top_city_values(spark, data_dir).collect()}
    assert all(v in top for v, c in counts.items() if c >= 0.02 * n)
    assert all(counts[v] >= 0.005 * n and abs(c - counts[v]) <= 0.005 * n for v, c in top.items())


def test_neighborhood_match_recovery_rate(spark, data_dir):
    _, runs = pages_py(data_dir)
    first = {}
    for slug in sorted(runs):
        for page, cards in runs[slug]:
            for card, name in enumerate(cards):
                if name is not None and name not in first:
                    first[name] = (slug, page, card)
    keys = sorted(first, key=lambda n: first[n])
    matrix = np.stack([trigram_vector_py(k) for k in keys])
    probes = {
        "upper": lambda v: v.upper(),
        "no_accents": lambda v: "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c)),
        "drop_last": lambda v: v[:-1],
        "suffix": lambda v: v + " - MG",
    }
    want = {kind: (len(keys), sum(nearest_py(trigram_vector_py(corrupt(k)), keys, matrix) == k for k in keys))
            for kind, corrupt in probes.items()}
    got = {r.kind: (r.n_probes, r.n_recovered) for r in
           trigram_jobs.neighborhood_match_recovery_rate(spark, data_dir).collect()}
    assert got == want
