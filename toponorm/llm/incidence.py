"""Sparse incidence matrices in compressed rows, and their products row by row.

An incidence matrix says which thing touches which: a token covers bytes, a document has
words. The product of two of them follows the touches through what they share, and its values
count the ways. Each row of a product is the sum of the right matrix's rows that the left row
names (Gustavson's method), so only entries that exist are ever visited.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SLICE_ENTRIES = 1 << 21


class Incidence(NamedTuple):
    """Row r holds ``columns[starts[r]:starts[r + 1]]``, ascending, with their ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def gathered(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of the named rows one after the other, and how many each row has."""
    sizes = np.diff(starts)[rows]
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts[rows] - before, sizes) + np.arange(int(sizes.sum())), sizes


def _summed(rows: np.ndarray, columns: np.ndarray, values: np.ndarray | None, height: int, width: int) -> Incidence:
    """A matrix of entries in any order; entries of one place add up."""
    keys = rows * width + columns
    if len(keys) == 0:
        return Incidence(np.zeros(height + 1, np.int64), keys, keys, width)
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys)
        keys, values = keys[order], None if values is None else values[order]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sums = np.diff(np.append(heads, len(keys))) if values is None else np.add.reduceat(values, heads)
    keys = keys[heads]
    filled = keys // width
    return Incidence(np.concatenate(([0], np.cumsum(np.bincount(filled, minlength=height)))), keys - filled * width, sums, width)


def incidence(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> Incidence:
    """The matrix that counts how often each (row, column) is given."""
    return _summed(np.asarray(rows, np.int64), np.asarray(columns, np.int64), None, height, width)


def product(left: Incidence, right: Incidence, slice_entries: int = SLICE_ENTRIES) -> Incidence:
    """``left`` times ``right``. Rows are worked on in slices, so memory follows the result
    and the slice, not the sum of all rows visited."""
    height = len(left.starts) - 1
    visits = np.concatenate(([0], np.cumsum(np.diff(right.starts)[left.columns])))[left.starts]
    parts, first = [], 0
    while first < height:
        last = int(np.searchsorted(visits, visits[first] + slice_entries, side="right")) - 1
        last = min(max(last, first + 1), height)
        own = slice(left.starts[first], left.starts[last])
        at, sizes = gathered(right.starts, left.columns[own])
        rows = np.repeat(np.arange(last - first), np.diff(left.starts[first:last + 1]))
        parts.append(_summed(np.repeat(rows, sizes), right.columns[at], np.repeat(left.values[own], sizes) * right.values[at],
                             last - first, right.width))
        first = last
    if not parts:
        return Incidence(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), right.width)
    sizes = np.concatenate([np.diff(part.starts) for part in parts])
    return Incidence(np.concatenate(([0], np.cumsum(sizes))), np.concatenate([part.columns for part in parts]),
                     np.concatenate([part.values for part in parts]), right.width)
