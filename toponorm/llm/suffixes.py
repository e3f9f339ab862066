"""Repeated strings within texts, from a suffix array and its longest common prefixes.

The suffixes of all texts of a stretch are sorted together, each text apart from the others,
by prefix doubling: the order by the first h bytes gives the order by the first 2h, and only
suffixes that are still tied go on. Neighbours in the final order have the longest common
prefixes, whose intervals are the maximal repeated strings.
"""

from __future__ import annotations

import numpy as np

from toponorm.llm.bytetext import gram_hashes, repeated_places

HEAD = 4
TAIL = 32


def _order(high: np.ndarray, low: np.ndarray, limit: int) -> np.ndarray:
    """The order of rows by (high, low), both below ``limit``."""
    bits, places = int(limit).bit_length(), len(high).bit_length()
    keys = (high.astype(np.uint64) << np.uint64(bits)) | low.astype(np.uint64)
    if 2 * bits + places > 64:
        return np.argsort(keys, kind="stable")
    # Sorting values with the place in their low bits is much faster than an argsort.
    packed = np.sort((keys << np.uint64(places)) | np.arange(len(high), dtype=np.uint64))
    return (packed & np.uint64((1 << places) - 1)).astype(np.int64)


def _first_order(data: np.ndarray, owner: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by text and first four bytes, a text's end before any byte; and where groups start."""
    padded = np.concatenate((data, np.zeros(HEAD, np.uint8))).astype(np.uint64)
    head = np.zeros(len(data), np.uint64)
    for place in range(HEAD):
        head = (head << np.uint64(8)) | np.where(left > place, padded[place:place + len(data)], np.uint64(0))
    keys = (((owner.astype(np.uint64) << np.uint64(32)) | head) << np.uint64(3)) | np.minimum(left, HEAD).astype(np.uint64)
    places = len(data).bit_length()
    if int(owner[-1]).bit_length() + 35 + places <= 64:
        packed = np.sort((keys << np.uint64(places)) | np.arange(len(data), dtype=np.uint64))
        order = (packed & np.uint64((1 << places) - 1)).astype(np.int64)
        ranked = packed >> np.uint64(places)
    else:
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
    new = np.ones(len(data), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return order, new


def _tied(new: np.ndarray) -> np.ndarray:
    """Rows whose group has others."""
    tied = ~new
    tied[:-1] |= ~new[1:]
    return tied


def _with_repeats(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Numbers of the texts that have some 32 bytes twice; the others need no suffix array."""
    hashes = gram_hashes(data, TAIL.bit_length() - 1)
    owner = np.repeat(np.arange(1, len(bounds), dtype=np.uint64) * np.uint64(0xD1342543DE82EF95), np.diff(bounds))
    return np.unique(np.searchsorted(bounds, repeated_places(hashes + owner[:len(hashes)]), side="right") - 1)


def longest_repeats(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of strings of ``least`` bytes or more (at least 32) that occur twice
    in their text: for each start, the longest such string. Occurrences may overlap."""
    some = _with_repeats(data, bounds)
    if not len(some):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = np.diff(bounds)[some]
    own = np.concatenate(([0], np.cumsum(sizes)))
    starts, lengths = _by_suffix_array(np.concatenate([data[bounds[i]:bounds[i + 1]] for i in some]), own, least)
    text = np.searchsorted(own, starts, side="right") - 1
    return starts - own[text] + bounds[some[text]], lengths


def _by_suffix_array(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.repeat(bounds[1:], sizes)
    order, new = _first_order(data, owner, ends - np.arange(len(data)))
    groups = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    ranks = np.empty(len(data), np.int64)
    ranks[order] = groups
    slots = np.flatnonzero(_tied(new))
    reach, levels = HEAD, []
    while len(slots):
        if reach >= TAIL:
            at = np.sort(order[slots])
            levels.append((reach, at, ranks[at]))
        where = order[slots]
        after = where + reach
        inside = after < ends[where]
        follow = np.where(inside, ranks[np.minimum(after, len(data) - 1)] + 1, 0)
        moved = _order(ranks[where], follow, len(data) + 1)
        where, follow = where[moved], follow[moved]
        before = ranks[where]
        new = np.ones(len(slots), bool)
        new[1:] = (before[1:] != before[:-1]) | (follow[1:] != follow[:-1])
        order[slots] = where
        ranks[where] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[_tied(new)]
        reach *= 2
    return _from_levels(data, ends, order, levels, least)


def _from_levels(data, ends, order, levels, least):
    """Common prefixes of neighbours in suffix order that share the first 32 bytes."""
    if not levels:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rank_at(level, places):
        _, at, ranks = level
        found = np.minimum(np.searchsorted(at, places), len(at) - 1)
        return np.where(at[found] == places, ranks[found], -1)

    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    second = levels[0][1]
    second = second[place[second] > 0]
    first = order[place[second] - 1]
    close = rank_at(levels[0], first)
    close = (close >= 0) & (close == rank_at(levels[0], second))
    first, second = first[close], second[close]
    shared = np.zeros(len(first), np.int64)
    for level in reversed(levels):
        a, b = rank_at(level, first + shared), rank_at(level, second + shared)
        shared += np.where((a >= 0) & (a == b), level[0], 0)
    room = np.minimum(ends[first] - first, ends[second] - second) - shared
    going = room > 0
    for _ in range(TAIL):
        rows = np.flatnonzero(going)
        if not len(rows):
            break
        equal = data[first[rows] + shared[rows]] == data[second[rows] + shared[rows]]
        shared[rows[equal]] += 1
        room[rows[equal]] -= 1
        going[rows] = equal & (room[rows] > 0)
    long = shared >= least
    return np.concatenate((first[long], second[long])), np.concatenate((shared[long], shared[long]))
