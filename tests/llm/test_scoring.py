"""The lattice model against a sum over all segmentations, and scores against plain counts."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from toponorm.llm.lattice import PieceLattice, read_pieces
from toponorm.llm.scoring import score_documents

from .conftest import prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(word: bytes, pieces: set[bytes]):
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            for rest in segmentations(word[end:], pieces):
                yield word[:end], *rest


def test_sums_over_all_segmentations():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b"ba", b" ab", b"aba", b"bb", b" b"]
    chance = dict(zip(pieces, np.random.default_rng(1).dirichlet(np.ones(len(pieces)))))
    logs = np.log([chance[p] for p in pieces])
    words = [b"a", b"b", b"abab", b"bbb", b"ababab", b"aabba", b"abab"]
    lattice = PieceLattice(pieces)
    ways = [{s: math.prod(chance[p] for p in s) for s in segmentations(b" " + w, set(pieces))} for w in words]
    assert np.allclose(lattice.log_probabilities(words, logs), [math.log(sum(w.values())) for w in ways])
    times = np.arange(1, len(words) + 1)
    want = Counter()
    for n, way in zip(times, ways):
        for pieces_used, p in way.items():
            for piece in pieces_used:
                want[piece] += n * p / sum(way.values())
    assert np.allclose(lattice.expected_counts(words, times, logs), [want[p] for p in pieces])


def test_every_byte_has_a_piece():
    pieces, starting = read_pieces(VOCABULARY)
    assert {bytes([b]) for b in range(256)} <= set(pieces) and abs(starting.sum() - 1) < 1e-9
    logs = PieceLattice(pieces).log_probabilities([b"\x00\xff", "漢字".encode(), b"the"], np.log(starting))
    assert np.isfinite(logs).all() and logs[2] > logs[1]


def test_scores(spark, documents):
    rows = [(i, prose(i, i * 7 % 90), "s") for i in range(200)]
    rows += [(500, None, "s"), (501, "", "s"), (502, "UPPER Upper upper É é", "s"), (503, "z" * 30_000, "s"),
             (504, "\xa0x \x1cy", "s"), (3, rows[3][1], "s"), (None, "lost id", None)]
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    df = documents(rows).selectExpr("*", "1 as block", "2 as word")
    got = score_documents(df, held, VOCABULARY).collect()
    tokens = [((t or "").encode().lower().split()) + [b""] for _, t, _ in rows]
    out = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _, _ in rows]
    counts = Counter(w for ws, o in zip(tokens, out) if not o for w in ws)
    total = sum(counts.values())
    want = sorted((str(i), o, len(ws), sum(w in counts for w in ws), total,
                   round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 6))
                  for (i, _, _), o, ws in zip(rows, out, tokens))
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    fresh = [r for r in got if r.held_out and r.n_tokens > 20]
    # Unseen texts of the trained kind are likelier than random letters of the same length.
    junk = next(r for r in got if r.doc_id == 503)
    assert np.mean([r.score / r.n_tokens for r in fresh]) > junk.score / junk.n_tokens
    assert score_documents(documents([]), held, VOCABULARY).count() == 0
