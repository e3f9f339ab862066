"""Marginal probability of words over all their segmentations into subword pieces.

A text is a sequence of independent pieces of an existing vocabulary, closed by an end piece.
A word's probability is the sum over every way to cut it into pieces, found by a forward
recursion in log space. Words are computed many at a time, in groups of like length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from toponorm.llm.bytetext import mix

SLOT_BITS = 20
GROUP_BYTES = 200_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a ``sentencepiece`` model as bytes, a space for its word mark, and their
    starting probabilities. The model's scores rank its pieces; Zipf's law turns a rank into
    a frequency. The pieces for single bytes cover whatever no other piece does."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, scores = {bytes([b]): -np.inf for b in range(256)}, []
    for number in range(model.get_piece_size()):
        if not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)
                or model.is_byte(number)):
            pieces[model.id_to_piece(number).replace("▁", " ").encode()] = model.get_score(number)
    scores = np.array(list(pieces.values()))
    ranks = np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
    starting = 1 / (ranks + 2.7)
    return list(pieces), starting / starting.sum()


class PieceLattice:
    """Pieces by the hash of their bytes, with one log probability (base e) each."""

    def __init__(self, pieces: list[bytes]):
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(piece) for piece in pieces], np.uint64)
        # Two tables of slots; the few pieces that collide in the first stand in the second.
        self.tables = []
        rest = np.arange(len(pieces))
        for shift in (64 - SLOT_BITS, 64 - 2 * SLOT_BITS):
            keys, numbers = np.zeros(1 << SLOT_BITS, np.uint64), np.full(1 << SLOT_BITS, len(pieces), np.int32)
            slots = self._slot(hashes[rest], shift)
            _, first = np.unique(slots, return_index=True)
            keys[slots[first]], numbers[slots[first]] = hashes[rest[first]], rest[first]
            self.tables.append((shift, keys, numbers))
            rest = np.delete(rest, first)
        if len(rest):
            raise ValueError("pieces collide in both tables")
        self.none = len(pieces)

    @staticmethod
    def _hash(piece: bytes) -> np.uint64:
        value = np.zeros(1, np.uint64)
        for byte in piece:
            value = value * _MULTIPLIER + _BYTE[byte]
        return mix(value)[0]

    @staticmethod
    def _slot(hashes: np.ndarray, shift: int) -> np.ndarray:
        return ((hashes >> np.uint64(shift)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(hashes.shape, self.none, np.int32)
        for shift, keys, numbers in self.tables:
            slots = self._slot(hashes, shift)
            np.copyto(out, numbers[slots], where=keys[slots] == hashes)
        return out

    def _groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of words of one length, and for each length of a piece and each start the
        number of the piece there."""
        lengths = np.array([len(word) + 1 for word in words])
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            size = int(lengths[order[at]])
            stop = min(int(np.searchsorted(lengths[order], size, side="right")), at + max(1, GROUP_BYTES // size))
            rows = order[at:stop]
            letters = np.frombuffer(b"".join(b" " + words[i] for i in rows), np.uint8).reshape(len(rows), size).T
            values, hashes = _BYTE[letters], np.zeros((size, len(rows)), np.uint64)
            found = np.full((min(size, self.longest), size, len(rows)), self.none, np.int32)
            for more in range(len(found)):
                hashes = hashes[:size - more] * _MULTIPLIER + values[more:]
                found[more, :size - more] = self._numbers(mix(hashes))
            yield rows, found
            at = stop

    @staticmethod
    def _add(parts: np.ndarray) -> np.ndarray:
        top = parts.max(axis=0)
        return top + np.log(np.exp(parts - top).sum(axis=0))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Log probability of each beginning of the words, the empty one first."""
        reach, size, count = weights.shape
        total = np.zeros((size + 1, count))
        for end in range(1, size + 1):
            most = min(reach, end)
            back = np.arange(most)
            total[end] = self._add(total[end - 1 - back] + weights[back, end - 1 - back])
        return total

    def log_probabilities(self, words: list[bytes], logs: np.ndarray) -> np.ndarray:
        """The marginal log probability of each word; ``logs`` has one for each piece."""
        logs, out = np.append(logs, -1e30), np.zeros(len(words))
        for rows, found in self._groups(words):
            out[rows] = self._forward(logs[found])[-1]
        return out

    def expected_counts(self, words: list[bytes], times: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words``, each of which occurs ``times``."""
        logs, out = np.append(logs, -1e30), np.zeros(self.none + 1)
        for rows, found in self._groups(words):
            weights = logs[found]
            forward = self._forward(weights)
            reach, size, count = weights.shape
            backward = np.zeros((size + 1, count))
            for start in range(size - 1, -1, -1):
                on = np.arange(min(reach, size - start))
                backward[start] = self._add(backward[start + 1 + on] + weights[on, start])
            for more in range(reach):
                ends = np.arange(more + 1, size + 1)
                share = np.exp(forward[:size - more] + weights[more, :size - more] + backward[ends] - forward[-1])
                out += np.bincount(found[more, :size - more].ravel(), (share * times[rows]).ravel(), self.none + 1)
        return out[:-1]
