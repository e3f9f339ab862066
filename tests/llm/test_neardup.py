"""Groups of near copies against all pairs of full shingle sets."""

from __future__ import annotations

import random

from toponorm.llm.components import components
from toponorm.llm.neardup import SETS, _full_sets, _linked, near_duplicates
from toponorm.llm.worktables import WorkTables

from .conftest import prose


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def least_reachable(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def test_groups(spark, documents):
    rng = random.Random(9)
    texts = []
    for seed in range(40):
        words = prose(seed, rng.randint(3, 150)).split(" ")
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "", "other word"])
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "a b", "A b", "a b c", texts[0].upper() if texts[0].isascii() else texts[0]]
    ids = rng.sample(range(10_000), len(texts))
    sets = {i: shingles(t) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = least_reachable(links, ids)
    df = documents([(i, t, "s") for i, t in zip(ids, texts)]).selectExpr("*", "1 as node", "2 as component")
    got = near_duplicates(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in ids}


def test_links_away_from_the_centres(spark):
    # One bucket of 60 texts that are near copies in pairs only: few pairs can hold a centre.
    texts = [(2 * seed + turn, prose(seed, 80) + end) for seed in range(1, 31) for turn, end in enumerate(("", " more"))]
    sets = spark.createDataFrame(texts, "node long, text string").mapInArrow(_full_sets, SETS)
    members = spark.createDataFrame([(7, node, 60) for node, _ in texts], "bucket long, node long, company long")
    got = {r.node: r.component for r in _linked(members, sets, WorkTables(spark, "pairs"), 75).collect()}
    assert got == {2 * seed + 1: 2 * seed for seed in range(1, 31)}


def test_odd_rows(spark, documents):
    text = prose(1, 30)
    rows = [(None, text, None), (7, text, "a"), (7, text, "a"), (9, text, "b"), (None, None, None), (8, None, "x")]
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(documents(rows)).collect())
    assert got == [(0, 0, True), (0, 7, False), (7, 7, True), (7, 7, True), (8, 8, True), (9, 7, False)]
    assert near_duplicates(documents([])).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1, 10_000), 300)
    links = [(a, b) for a, b in zip(nodes, nodes[1:]) if rng.random() < 0.95]
    want = least_reachable(links, nodes)
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in components(df, WorkTables(spark, "chains")).collect()}
    assert got == {n: c for n, c in want.items() if n != c}
