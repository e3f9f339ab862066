"""Removal of long repeats against a scan of every window in corpus order."""

from __future__ import annotations

import random

from toponorm.llm.longmatch import SuffixLevels, remove_long_repeats

from .conftest import prose


def expected(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_matches_a_scan_of_all_windows(spark, documents):
    rng = random.Random(5)
    shared = [prose(1000 + i, 40) for i in range(3)]
    rows = []
    for i in range(60):
        text = prose(i, rng.randint(0, 120))
        if i % 3 == 0:
            text += shared[i % 2] + prose(500 + i, 10)
        if i % 7 == 0:
            text = text + "!" + text
        rows.append((i * 3 % 61, text))
    rows += [(100, None), (101, ""), (102, "short"), (103, "a" * 350), (104, "a" * 99), (105, "é" * 150_000),
             (106, rows[0][1]), (107, rows[0][1] + "x"), (108, "x" + rows[0][1])]
    want = expected(rows, 100)
    got = {r.doc_id: r for r in remove_long_repeats(documents([(i, t, "s") for i, t in rows])).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        row = got[doc_id]
        assert bytes(row.kept) == want[doc_id], doc_id
        data = (text or "").encode()
        assert sum(s.stop - s.start for s in row.removed) == len(data) - len(row.kept)
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_odd_rows(spark, documents):
    text = prose(1, 60)
    rows = [(None, text, None), (4, text, "a"), (4, text, "a"), (None, None, None), (9, text, "b")]
    df = documents(rows).selectExpr("*", "1 as anchor", "'x' as spans", "2 as row_key")
    got = sorted(((r.doc_id is None, r.doc_id or 0, len(r.kept)) for r in remove_long_repeats(df).collect()))
    assert got == [(False, 4, len(text.encode())), (False, 4, len(text.encode())), (False, 9, 0), (True, 0, 0), (True, 0, 0)]
    assert remove_long_repeats(documents([])).count() == 0


def test_levels_grow_geometrically():
    import numpy as np

    family = SuffixLevels(4)
    for at in range(64):
        new = np.array([b"%04d" % (at * 2), b"%04d" % (at * 2 + 1), b"0000"], "S4")
        # The fixed suffix is new only to the first batch, which holds it twice.
        assert family.add(new).tolist() == [False, False, True]
    assert len(family.levels) <= 8 and sum(map(len, family.levels)) == 128
