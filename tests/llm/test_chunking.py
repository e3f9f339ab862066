"""Content-defined chunks: byte-wise gear hash, first holders, and passages of many lengths."""

from __future__ import annotations

import numpy as np

from toponorm.llm.chunking import _GEAR, chunk_bounds, gear_hashes, remove_repeated_chunks

from .conftest import prose


def test_gear_hash_rolls():
    data = np.frombuffer(prose(1, 60).encode(), np.uint8)
    got, rolling = gear_hashes(data), 0
    for at, byte in enumerate(data.tolist()):
        rolling = ((rolling << 1) + int(_GEAR[byte])) & 0xFFFF
        assert got[at] == rolling


def stretches_of(text: bytes) -> list[tuple[int, int]]:
    """From each chunk that begins a stretch to the first cut at 100 bytes or more."""
    starts, ends, leads = (x.tolist() for x in chunk_bounds(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
    return [(a, next(b for b in ends if b >= a + 100)) for a, lead in zip(starts, leads) if lead and a + 100 <= len(text)]


def test_removes_what_starts_earlier(spark, documents):
    passage = prose(99, 80)
    texts = [prose(i, 60) for i in range(40)]
    for i in range(5, 40, 5):
        texts[i] = texts[i][:i * 3] + " " + passage + texts[i][i * 3:]
    texts += [None, "", "é" * 400, texts[0], "Z" + texts[0], texts[1] + texts[1]]
    rows = [(i * 7 % 83, t, "s") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in remove_repeated_chunks(documents(rows).selectExpr("*", "1 as digest", "2 as place")).collect()}
    seen = set()
    for doc_id, text, _ in sorted(rows):
        raw, gone = (text or "").encode(), set()
        for a, b in stretches_of(raw):
            if raw[a:b] in seen:
                gone.update(range(a, b))
            seen.add(raw[a:b])
        assert {at for s in got[doc_id].removed for at in range(s.start, s.stop)} == gone, doc_id
        assert bytes(got[doc_id].kept) == bytes(byte for at, byte in enumerate(raw) if at not in gone)
        bytes(got[doc_id].kept).decode()
    holders = sorted(i * 7 % 83 for i in range(5, 40, 5))
    removed = [sum(s.stop - s.start for s in got[i].removed) for i in holders]
    assert removed[0] == 0 and min(removed[1:]) > len(passage.encode()) * 0.7


def test_finds_short_passages(spark, documents):
    """Of passages with 250 bytes, each in two texts, at most one in fifty stays; of 200, one in ten."""
    for size, missed in ((250, 0.02), (200, 0.1)):
        passages = [prose(1000 + i, 90)[:size] for i in range(300)]
        rows = [(i + 300 * copy, f"{prose(5000 + i + 300 * copy, 20)} {passages[i]} {prose(9000 + i + 300 * copy, 20)}", "s")
                for i in range(300) for copy in (0, 1)]
        got = remove_repeated_chunks(documents(rows)).collect()
        assert not any(r.removed for r in got if r.doc_id < 300)
        assert sum(not r.removed for r in got if r.doc_id >= 300) <= 300 * missed


def test_phrases_from_several_texts_stay(spark, documents):
    """A text made of phrases that each stand in another earlier text is no repeat."""
    phrases = [prose(i, 90)[:80] for i in range(30)]
    rows = [(i, f"{prose(100 + i, 20)} {phrase} {prose(200 + i, 20)}", "s") for i, phrase in enumerate(phrases)]
    rows.append((99, " ".join(phrases), "s"))
    assert not any(r.removed for r in remove_repeated_chunks(documents(rows)).collect())


def test_odd_rows(spark, documents):
    text = prose(3, 80)
    rows = [(None, text, None), (2, text, "a"), (2, text, "a"), (None, None, None)]
    got = sorted((r.doc_id is None, len(r.kept) > 100) for r in remove_repeated_chunks(documents(rows)).collect())
    assert got == [(False, True), (False, True), (True, False), (True, False)]
    assert remove_repeated_chunks(documents([])).count() == 0
