"""Listing versions: late rows (two-level running maximum) and exact re-exports, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from toponorm.operators import versions


# Listing versions below are made up for the test.


def test_late_versions_match_brute_force(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for row_id in range(400):
        listing = rng.choice([1, 1, 1, 2, 3, None])          # one id holds half of the rows
        stamp = None if rng.random() < 0.1 else t0 + dt.timedelta(hours=rng.randint(0, 50))
        rows.append((row_id, listing, stamp))
    df = spark.createDataFrame(rows, "row_id long, id long, updated_at timestamp")
    want = set()
    for row_id, listing, stamp in rows:
        if listing is None or stamp is None:
            continue
        earlier = [s for r, i, s in rows if i == listing and s is not None and r < row_id]
        if earlier and max(earlier) > stamp:
            want.add((row_id, max(earlier)))
    for bucket_rows in (7, 1 << 20):
        got = {(r.row_id, r.max_earlier) for r in versions.late_versions(df, bucket_rows=bucket_rows).collect()}
        assert got == want


def test_repeated_rows_group_nan_null_and_lists(spark):
    nan = float("nan")
    rows = [(1, 10, nan, ["a"], None), (2, 10, nan, ["a"], None), (3, 10, nan, ["b"], None),
            (4, None, None, None, None), (5, None, None, None, None), (6, 11, 0.0, [], "x")]
    df = spark.createDataFrame(rows, "row_id long, id long, preco double, tags array<string>, note string")
    got = sorted((r.first_row_id, r.n_rows, r.id) for r in versions.repeated_rows(df).collect())
    assert got == [(1, 2, 10), (4, 2, None)]


def test_latest_versions(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, 7, t0, 1), (2, 7, None, 2), (3, 7, t0, 3), (4, 8, None, 1), (5, None, t0, 1)]
    df = spark.createDataFrame(rows, "row_id long, id long, updated_at timestamp, status long")
    got = {r.id: (r.row_id, r.n_versions) for r in versions.latest_versions(df, ("row_id", "updated_at", "status")).collect()}
    assert got == {7: (3, 3), 8: (4, 1)}
