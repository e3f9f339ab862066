"""Exact nearest-neighbour join: every strategy against brute force, ties included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from toponorm.operators import nearest as nearest_module
from toponorm.operators.approximate import approx_nearest
from toponorm.operators.nearest import nearest
from toponorm.operators.similarity import pairs_within


def brute(queries, cands, k=1, metric="l2"):
    out = {}
    for qid, q in queries:
        if q is None:
            out[qid] = []
            continue
        q = np.asarray(q, dtype=np.float64)
        scored = []
        for key, c in cands:
            c = np.asarray(c, dtype=np.float64)
            if metric == "l2":
                d = float(np.sqrt(np.sum((q - c) ** 2)))
                scored.append((round(d, 9), key, d))
            else:
                qn, cn = np.linalg.norm(q), np.linalg.norm(c)
                if qn == 0 or cn == 0:
                    continue
                s = float(np.dot(q, c) / (qn * cn))
                scored.append((-round(s, 9), key, s))
        scored.sort()
        out[qid] = [(key, d) for _, key, d in scored[:k]]
    return out


def frames(spark, queries, cands):
    q = spark.createDataFrame(queries, "qid string, embedding array<double>")
    c = spark.createDataFrame(cands, "key string, embedding array<double>")
    return q, c


def test_hand_written_cases(spark):
    cands = [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [10.0, 1.0])]
    queries = [("plain", [0.9, 0.0]), ("tie", [0.5, 0.5]), ("cos_differs", [1.0, 0.1]), ("far", [-99.0, 0.0]),
               ("null", None)]
    q, c = frames(spark, queries, cands)
    for strategy in ("broadcast", "blocked"):
        got = {r.qid: r.key for r in nearest(q, c, query_cols=["qid"], strategy=strategy, cell_rows=2).collect()}
        assert got == {"plain": "a", "tie": "a", "cos_differs": "a", "far": "b", "null": None}
    cosine = {r.qid: r.key for r in nearest(q, c, query_cols=["qid"], metric="cosine").collect()}
    assert cosine["cos_differs"] == "c"


@pytest.mark.parametrize("k,metric", [(1, "l2"), (3, "l2"), (1, "cosine")])
def test_strategies_agree_with_brute_force(spark, k, metric):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 8))
    # Repeated candidate vectors and queries equal to candidates make exact ties.
    cand_vecs = np.vstack([base, base[:5]])
    cands = [(f"k{i:03d}", v.tolist()) for i, v in enumerate(cand_vecs)]
    qv = np.vstack([rng.normal(size=(60, 8)), base[:10], np.zeros((1, 8))])
    queries = [(f"q{i:03d}", v.tolist()) for i, v in enumerate(qv)]
    expected = brute(queries, cands, k, metric)
    q, c = frames(spark, queries, cands)
    for strategy in ("broadcast", "blocked"):
        rows = nearest(q, c, query_cols=["qid"], k=k, metric=metric, strategy=strategy, cell_rows=7).collect()
        score = "distance" if metric == "l2" else "similarity"
        got = {}
        for r in rows:
            if r.key is not None:
                got.setdefault(r.qid, []).append((r["rank"], r.key, r[score]))
        for qid, want in expected.items():
            have = [(key, s) for _, key, s in sorted(got.get(qid, []))]
            assert [h[0] for h in have] == [w[0] for w in want], (strategy, qid)
            assert np.allclose([h[1] for h in have], [w[1] for w in want])


def test_order_columns_break_ties(spark):
    cands = spark.createDataFrame([("z", 0, [1.0, 0.0]), ("a", 1, [1.0, 0.0])], "key string, ord int, embedding array<double>")
    q = spark.createDataFrame([("q", [1.0, 0.0])], "qid string, embedding array<double>")
    assert nearest(q, cands, query_cols=["qid"], order=["ord"]).first().key == "z"
    assert nearest(q, cands, query_cols=["qid"]).first().key == "a"


def test_approximate_index_respects_its_bound(spark):
    rng = np.random.default_rng(3)
    cand_vecs = rng.normal(size=(300, 6))
    cands = [(f"k{i:03d}", v.tolist()) for i, v in enumerate(cand_vecs)]
    queries = [(f"q{i:03d}", (cand_vecs[i % 300] + rng.normal(scale=0.05, size=6)).tolist()) for i in range(200)]
    q, c = frames(spark, queries, cands)
    expected = brute(queries, cands)
    rows = approx_nearest(q, c, query_cols=["qid"], n_lists=12, n_probe=2, strategy="index").collect()
    assert len(rows) == len(queries)
    auto = approx_nearest(q, c, query_cols=["qid"]).collect()
    assert {r.qid: r.key for r in auto} == {qid: want[0][0] for qid, want in expected.items()}
    assert len(rows) == len(queries)
    exact = 0
    for r in rows:
        best = expected[r.qid][0][1]
        assert r.distance <= 1.2 * best + 1e-6
        exact += round(r.distance, 9) <= round(best, 9)
    assert exact >= 0.95 * len(rows)


def test_pairs_within_radius_match_brute_force(spark):
    rng = np.random.default_rng(11)
    vecs = rng.normal(scale=0.4, size=(50, 4))
    cands = [(f"k{i:02d}", v.tolist()) for i, v in enumerate(vecs)]
    c = spark.createDataFrame(cands, "key string, embedding array<double>")
    want = set()
    for i in range(50):
        for j in range(i + 1, 50):
            d = float(np.linalg.norm(vecs[i] - vecs[j]))
            if d <= 0.7:
                want.add((cands[i][0], cands[j][0], round(d, 9)))
    for block_rows in (1000, 9):
        got = {(r.key_a, r.key_b, round(r.distance, 9)) for r in pairs_within(c, 0.7, block_rows=block_rows).collect()}
        assert got == want


def test_encoders_inside_both_strategies(spark):
    from toponorm.functions.trigram import trigram_vector_py

    # Made-up place names for the test, with accents, case and spacing variants.
    keys = ["sao joao", "sao jose", "uberaba", "uberlandia", "pingo dagua", "agua boa", "aguas claras"]
    texts = ["São João", "SAO JOSE ", "Uberlândia", "uberaba", "Pingo-d'Água", "Água  Boa", None, "", "x"]
    c = spark.createDataFrame([(k, k) for k in keys], "key string, name string")
    q = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "qid int, text string")
    matrix = np.stack([trigram_vector_py(k) for k in keys])
    want = {}
    for i, t in enumerate(texts):
        if t is None:
            want[i] = None
            continue
        d = np.sqrt(((matrix - trigram_vector_py(t)) ** 2).sum(axis=1))
        want[i] = min(keys, key=lambda k: (round(float(d[keys.index(k)]), 9), k))
    for strategy in ("broadcast", "blocked"):
        found = nearest(q, c, query_cols=["qid"], query_vector="text", candidate_vector="name", strategy=strategy,
                        cell_rows=3, query_encoder=trigram_vector_py, candidate_encoder=trigram_vector_py)
        assert {r.qid: r.key for r in found.collect()} == want


def test_no_candidates_match_nothing(spark):
    queries = spark.createDataFrame([("a", [1.0, 2.0]), ("b", None)], "text string, embedding array<double>")
    none = spark.createDataFrame([], "key string, embedding array<double>")
    for metric in ("l2", "cosine"):
        found = nearest(queries, none, query_cols=["text"], metric=metric)
        assert sorted(map(tuple, found.collect())) == [("a", None, None, None), ("b", None, None, None)]


def test_many_cells_are_dealt_over_as_many_partitions(spark, monkeypatch):
    points = spark.range(100).select(F.col("id").cast("string").alias("key"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("embedding"))
    merge, partitions = nearest_module.merge_cells, []

    def counted(local, *args):
        partitions.append(local.rdd.getNumPartitions())
        return merge(local, *args)

    monkeypatch.setattr(nearest_module, "merge_cells", counted)
    found = nearest_module.nearest(points.withColumnRenamed("key", "text"), points, query_cols=["text"], strategy="blocked", cell_rows=10)
    assert all(r.text == r.key for r in found.collect())
    assert partitions == [100]
