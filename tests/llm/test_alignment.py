"""Alignment figures equal those of whole texts, counted one token pair at a time."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter, defaultdict
from glob import glob

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from toponorm.llm.alignment import Aligner, _align, align_tokenizers
from toponorm.llm.incidence import incidence, product
from toponorm.llm.worktables import WorkTables, small_batches

from .conftest import prose


def test_products_equal_dense_ones():
    rng = np.random.default_rng(3)
    for slice_entries in (1, 50, 1 << 20):
        left, right = rng.integers(0, 3, (9, 14)) * (rng.random((9, 14)) < 0.3), rng.integers(0, 3, (14, 6)) * (rng.random((14, 6)) < 0.3)
        sparse = [incidence(*(np.repeat(x, m.ravel()) for x in (np.indices(m.shape)[0].ravel(), np.indices(m.shape)[1].ravel())), *m.shape)
                  for m in (left, right)]
        got = product(*sparse, slice_entries)
        dense = np.zeros((9, 6), int)
        dense[np.repeat(np.arange(9), np.diff(got.starts)), got.columns] = got.values
        assert (dense == left @ right).all()


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


class Whole:
    """Both vocabularies by their own libraries, on whole texts."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        self.pieces = [side.pieces for side in Aligner(a_path, b_path).sides]

    def encode(self, text: str):
        return self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)


def tokens(whole: Whole, text: str | None):
    """Ids and byte ends of both vocabularies."""
    if not text:
        return None
    sides = [(ids, [pieces[x] for x in ids]) for ids, pieces in zip(whole.encode(text), whole.pieces)]
    if any(b"".join(parts) != (" " + text).encode() for _, parts in sides):
        return None
    return [list(zip(ids, np.cumsum([len(part) for part in parts]).tolist(), map(len, parts))) for ids, parts in sides]


def brute_force(whole: Whole, texts: list[str | None]):
    found, counts, out = [], Counter(), []
    for text in texts:
        if (both := tokens(whole, text)) is None:
            found.append(None)
            continue
        a, b = both
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups = [([x for x in a if low < x[1] <= high], [x for x in b if low < x[1] <= high]) for low, high in zip([0, *cuts], cuts)]
        links = [(x, y) for xs, ys in groups for x, *_ in xs for y, *_ in ys]
        counts.update(set(links))
        overlaps = sum(min(x[1], y[1]) > max(x[1] - x[2], y[1] - y[2]) for xs, ys in groups for x in xs for y in ys)
        found.append((len(a), len(b), groups, links, overlaps))
    best = defaultdict(int)
    for (x, _), count in counts.items():
        best[x] = max(best[x], count)
    for got in found:
        if got is None:
            out.append((0, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links, overlaps = got
        text = ";".join("|".join(",".join(str(x[0]) for x in side) for side in group) for group in groups)
        out.append((n_a, n_b, len(groups), len(links), overlaps, sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), text))
    return out


@pytest.mark.parametrize("max_pairs", [2_000_000, 40, 0])
def test_equals_brute_force(spark, documents, paths, max_pairs):
    texts = [prose(seed, 60) for seed in range(25)] + [
        None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\r\nline\n\n end\n ", "it's <|endoftext|> <s> <0x0A>", "x▁y", "a\xa0 b\x1c c  d",
        "".join(map(chr, range(0x4E00, 0x4F80))), "🙂🙃" * 30, "a" * 5000, "Zusammenhänge über naïve Ideen; 12345 67", "\x00 \x01", "ﬁ Å é"]
    texts += texts[:5]
    want = brute_force(Whole(*paths), texts)
    df = documents([(i, text, "s") for i, text in enumerate(texts)]).selectExpr("*", "1 as groups", "2 as rare").repartition(3)
    got = align_tokenizers(df, *paths, max_pairs=max_pairs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_overlaps, r.n_best, r.count_sum, r.groups) == want[r.row.doc_id], texts[r.row.doc_id]
    assert align_tokenizers(documents([]), *paths, max_pairs=max_pairs).count() == 0


def test_forgets_words_when_full(paths):
    aligner, whole = Aligner(*paths, most_words=100), Whole(*paths)
    for seed in range(5):
        text = prose(seed, 100)
        assert [ids.tolist() for ids, _ in aligner.encode([text])] == list(whole.encode(text))
        assert len(aligner.words[0]) < 200


def test_memory_does_not_follow_the_batch(paths):
    text = prose(1, 500)

    def peak(texts: int) -> int:
        batch = pa.RecordBatch.from_pydict({"row": range(texts), "text": [text] * texts})
        tracemalloc.start()
        next(_align(*paths, "int32")(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(200)  # the vocabularies are read once
    assert peak(10_000) < peak(200) + 5_000_000


def test_long_rows_travel_in_small_batches_and_row_groups(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    rows = spark.range(0, 3000, 1, 1).selectExpr("id", "sha2(string(id), 512) as text")
    tables = WorkTables(spark, "test")
    with small_batches(spark, 700):
        assert [r.rows for r in rows.mapInArrow(sizes, "rows long").collect()] == [700, 700, 700, 700, 200]
    assert [r.rows for r in rows.mapInArrow(sizes, "rows long").collect()] == [3000]
    assert tables.keep("rows", rows, 50_000).count() == 3000
    file, = glob(f"{tables.folder.removeprefix('file:')}/rows/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 3
