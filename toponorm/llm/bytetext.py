"""Texts of an Arrow batch as one byte array, and vectorised work on its words and windows.

A string column already holds its texts back to back in UTF-8, so the operators read that
buffer in place and compute on all texts of a stretch at once with numpy. Memory follows
the stretch, not the batch or the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STRETCH_BYTES = 1 << 18

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)


def utf8_column(batch: pa.RecordBatch, name: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column's texts, back to back, and the n + 1 offsets of the
    texts in them. A null counts as an empty text."""
    column = batch.column(batch.schema.get_field_index(name))
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    size = int(bounds[-1] - bounds[0])
    if size == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, size, int(bounds[0])), bounds - bounds[0]


def stretches(bounds: np.ndarray, limit: int = STRETCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes together, or one longer text."""
    first, count = 0, len(bounds) - 1
    while first < count:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * _M2
    values = (values ^ (values >> np.uint64(27))) * _M3
    return values ^ (values >> np.uint64(31))


# One random 64-bit number for each byte value and each of 64 places in a word.
_PLACES = 64
_BYTE_AT = mix(np.arange(1, 256 * _PLACES + 1, dtype=np.uint64) * _M1).reshape(_PLACES, 256)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes other than ASCII white space) of the
    texts at ``bounds``; a word never crosses texts."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = ~_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z if ``lower``: the sum of a random number
    for each (byte, place), with the places beyond 64 folded in by a multiplier."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    heads = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    places = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
    letters = data[np.repeat(starts, lengths) + places]
    if lower:
        letters = _LOWER[letters]
    values = _BYTE_AT[places % _PLACES, letters]
    if int(lengths.max()) > _PLACES:
        values = values * (np.uint64(2) * (places // _PLACES).astype(np.uint64) + np.uint64(1))
        values = np.where(places >= _PLACES, mix(values), values)
    return mix(np.add.reduceat(values, heads) + lengths.astype(np.uint64))


def joined_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive hashes."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for place in range(size):
        out = mix(out * _M1 + hashes[place:place + count] + np.uint64(place + 1))
    return out


def gram_hashes(data: np.ndarray, power: int) -> np.ndarray:
    """A 64-bit hash of the 2 ** ``power`` bytes from each position, built by doubling."""
    hashes = _BYTE_AT[0][data]
    for level in range(power):
        step = 1 << level
        if len(hashes) <= step:
            return np.zeros(0, np.uint64)
        hashes = hashes[:-step] * _M1 + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _M3
    return hashes


def repeated_places(hashes: np.ndarray) -> np.ndarray:
    """Places of hashes that occur twice or more, in no order. Compares their leading bits, at
    least 32 of them, so a few places may be listed that do not repeat."""
    places = np.uint64((1 << max(1, len(hashes).bit_length())) - 1)
    packed = np.sort((hashes & ~places) | np.arange(len(hashes), dtype=np.uint64))
    equal = np.flatnonzero((packed[1:] ^ packed[:-1]) <= places)
    found = np.zeros(len(hashes), bool)
    found[equal] = True
    found[equal + 1] = True
    return (packed[found] & places).astype(np.int64)
