"""The scoring kernel of the nearest join against brute force, on small integer vectors
where exact ties are common."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from toponorm.operators.nearest import score_top_k

vectors = st.lists(st.lists(st.integers(min_value=-2, max_value=2), min_size=3, max_size=3), min_size=1, max_size=25)


def brute(queries, cands, k, metric):
    out = []
    for q in queries:
        scored = []
        for i, c in enumerate(cands):
            if metric == "l2":
                d = float(np.sqrt(np.sum((q - c) ** 2)))
                scored.append((round(d, 9), i, d))
            else:
                qn, cn = np.linalg.norm(q), np.linalg.norm(c)
                if qn == 0 or cn == 0:
                    continue
                s = float(np.dot(q, c) / (qn * cn))
                scored.append((-round(s, 9), i, s))
        scored.sort()
        out.append([(i, v) for _, i, v in scored[:k]])
    return out


@settings(max_examples=200, deadline=None)
@given(vectors, vectors, st.integers(min_value=1, max_value=4), st.sampled_from(["l2", "cosine"]))
def test_kernel_matches_brute_force(qs, cs, k, metric):
    q = np.array(qs, dtype=np.float64)
    c = np.array(cs, dtype=np.float64)
    got = score_top_k(q, np.ones(len(q), dtype=bool), c, k, metric)
    want = brute(q, c, k, metric)
    for g, w in zip(got, want):
        assert [i for i, _ in g] == [i for i, _ in w]
        assert np.allclose([v for _, v in g], [v for _, v in w])
