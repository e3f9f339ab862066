"""Counts, repeated strings and verdicts against plain loops over each text."""

from __future__ import annotations

import random
import re

import numpy as np

from toponorm.llm.repetition import judge_repetition
from toponorm.llm.suffixes import longest_repeats

from .conftest import prose


def repeats(text: bytes, least: int) -> tuple[set, int]:
    """Covered bytes and the longest repeat, from all pairs of positions."""
    covered, longest = set(), 0
    for a in range(len(text)):
        for b in range(a + 1, len(text) - least + 1):
            if text[a:a + least] == text[b:b + least]:
                n = least
                while b + n < len(text) and text[a + n] == text[b + n]:
                    n += 1
                covered.update(range(a, a + n), range(b, b + n))
                longest = max(longest, n)
    return covered, longest


def test_repeated_strings():
    rng = random.Random(3)
    texts = [b"", b"ab" * 100, bytes(150), b"x" * 31, b"".join(rng.choices([b"\0", b"ab", b"c"], k=200))]
    for seed in range(12):
        piece = prose(seed, 12).encode()
        texts.append(prose(seed + 50, 9).encode() + piece + prose(seed + 90, 3).encode() + piece[seed:] + piece[:60])
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    starts, lengths = longest_repeats(data, bounds, 40)
    for text, low, high in zip(texts, bounds, bounds[1:]):
        own = (starts >= low) & (starts < high)
        got = {p for s, n in zip(starts[own] - low, lengths[own]) for p in range(s, s + n)}
        want, longest = repeats(text, 40)
        assert got == want and max(lengths[own], default=0) == longest


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_counts_and_verdicts(spark, documents):
    clean = prose(7, 300)
    texts = [None, "", " \n\t", "a", "a b c a b c", "#1 * x & <b>", "one\n\none\r\none\n one", clean, prose(8, 49),
             clean + clean, clean[:900] + "\n" + clean[:900] + clean[900:], "spam eggs ham " * 40, "é€😀 " * 60, "z" * 5000,
             "a b c", "b c d"]
    df = documents([(i, t, "s") for i, t in enumerate(texts)] + [(7, clean, None)]).selectExpr("*", "1 as counts", "2 as kept")
    rows = judge_repetition(df).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.row.doc_id]
        got = r.counts
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == counts(text), text
        assert r.row.text == text and r.row.kept == 2
        assert r.base_failed == (got.n_words < 50 or 100 * got.n_repeat_words > 50 * got.n_words)
    assert {r.row.doc_id for r in rows if r.kept} == {7}
    assert judge_repetition(documents([])).count() == 0
