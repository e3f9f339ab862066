"""Targets against repeated resharing, and the mix against its promises."""

from __future__ import annotations

from collections import defaultdict

from toponorm.llm.mixing import mix_sources, source_targets

from .conftest import prose

LAST = chr(0x10FFFF) * 2


def shares(sizes: dict, weights=(1, 2, 3)) -> dict:
    """Hand out all words by weight; what exceeds three times a source's size is shared anew."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        over = {s for s in free if target[s] >= 3 * sizes[s]}
        left = sum(target[s] - 3 * sizes[s] for s in over)
        target.update({s: 3.0 * sizes[s] for s in over})
        free -= over
    return target


def test_targets(spark):
    for sizes in ({"a": 10, "b": 5, "c": 900, None: 1}, {"z": 5}, {"a": 0, "é": 3, "e": 7}, {"a": 0}, {None: 4, "": 1000},
                  {f"s{i}": (i * 37) % 101 + 1 for i in range(40)}):
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(df, [1, 2, 3]).collect()}
        want = shares(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 for s in want), sizes


def test_mix(spark, documents):
    rows = [(i, prose(i, 5 + i % 40), "hot" if i % 3 else f"s{i % 5}") for i in range(1500)]
    rows += [(2000, None, "s1"), (2001, "", None), (2002, "a b c", None), (2003, "\xa0", "empty?"), (2004, None, "none")]
    rows += [(5, rows[5][1], rows[5][2])]
    df = documents(rows).selectExpr("*", "1 as turn", "2 as size")
    got = mix_sources(df, [1, 2, 3]).collect()
    assert len(got) == len(rows)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 3 and r.row.turn == 1
        assert r.size == len((r.row.text or "").encode().split())
        taken[r.row.source] += r.copies * r.size
        size[r.row.source] += r.size
        target[r.row.source] = r.target
    want = shares(size)
    for source in want:
        assert abs(target[source] - want[source]) < 1e-6
        assert abs(taken[source] - target[source]) <= 45 * 2, source
    again = mix_sources(df.repartition(5), [1, 2, 3]).collect()
    assert sorted((str(r.row), r.copies) for r in got) == sorted((str(r.row), r.copies) for r in again)
    assert mix_sources(documents([]), [1, 2, 3]).count() == 0
