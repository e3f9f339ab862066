"""Comparing Spark results with reference results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

FLOAT_DIGITS = 9


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, FLOAT_DIGITS)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalise(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def row_bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, label: str = "") -> None:
    got, want = row_bag(actual), row_bag(expected)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
