"""Packed pieces against whole-text tokenization and the promises of the layout."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from toponorm.llm.packing import SumOfSquares, pack_documents

from .conftest import prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces(spark, documents):
    texts = [None, "", " ", "Don't WE'LL it's x<|endoftext|>y <|startoftext|> ª º µ Straße İstanbul ΣΑΣ ﬁ 12½ 3.14",
             "a b c d\x1ce Áb 漢字 😀👍🏽 ''' foo'S _x_ `~^ \x00 \x7f", "word " * 8191, "word " * 8192, "É" * 9000]
    texts += [prose(i, i * 7 % 400) for i in range(80)]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "lone", None), (3, texts[3], "s")]
    pieces = pack_documents(documents(rows).selectExpr("*", "1 as piece", "2 as length"), VOCABULARY).collect()
    whole = Tokenizer.from_file(VOCABULARY)
    want = []
    for doc_id, text, _ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(map(str, (tuple(p)[:5] for p in pieces))) == sorted(map(str, want))
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert pack_documents(documents([]), VOCABULARY).count() == 0


def test_few_sequences():
    rng = random.Random(2)
    sizes = [min(4096, int(rng.lognormvariate(6.5, 1.1)) + 1) for _ in range(20_000)]
    packer = SumOfSquares(4096)
    for size in sizes:
        packer.place(size)
    assert packer.count <= 1.01 * math.ceil(sum(sizes) / 4096)
