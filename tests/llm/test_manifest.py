"""The manifest's digests and proofs equal a plain in-memory tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from toponorm.llm.manifest import digest_of_fields, folded, merkle_manifest, path_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and each one's digests before and after it, from below."""
    paths, owners = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for low in range(0, len(nodes), fanout):
            run = nodes[low:low + fanout]
            for at in range(len(run)):
                for leaf in owners[low + at]:
                    paths[leaf].append(("".join(run[:at]), "".join(run[at + 1:])))
            above.append(sha("".join(run)))
            held.append([leaf for own in owners[low:low + fanout] for leaf in own])
        nodes, owners = above, held
    return nodes[0], paths


def expected(rows: list[tuple], fanout: int) -> dict:
    """``rows`` of (tree, key, leaf) to (leaf, subroot, root, path)."""
    trees = sorted({t for t, _, _ in rows}, key=lambda t: (t is not None, (t or "").encode()))
    own = {t: sorted(((k is not None, k or 0), leaf) for s, k, leaf in rows if s == t) for t in trees}
    roots = {t: tree([leaf for _, leaf in own[t]], fanout) for t in trees}
    root, above = tree([roots[t][0] for t in trees], fanout)
    return {(t, leaf): (roots[t][0], root, path + above[at]) for at, t in enumerate(trees)
            for (_, leaf), path in zip(own[t], roots[t][1])}


@pytest.mark.parametrize("fanout, levels", [(3, 5), (3, 1), (2, 2)])
def test_equals_a_plain_tree(spark, fanout, levels):
    rows = [("hot", i, sha(f"h{i}")) for i in range(85)] + [(f"s{i:02}", i % 7, sha(f"s{i}")) for i in range(23)]
    rows += [(None, 5, sha("n5")), (None, None, sha("n")), ("", 1, sha("e")), ("é", -3, sha("u")), ("é", 2, sha("v")), ("é", 2, sha("w"))]
    df = spark.createDataFrame([(*row, 0) for row in rows], "source string, doc_id long, leaf string, rank int").repartition(7)
    got = merkle_manifest(df, "source", "doc_id", "leaf", fanout=fanout, levels=levels).withColumns({
        "folded": folded(F.col("leaf"), F.col("path")), "changed": folded(F.sha2("leaf", 256), F.col("path")),
        "proof": path_digest(F.col("path"))}).collect()
    want = expected(rows, fanout)
    assert len(got) == len(rows)
    for r in got:
        subroot, root, path = want[r.row.source, r.leaf]
        assert (r.subroot, r.root, [tuple(x) for x in r.path]) == (subroot, root, path)
        assert r.folded == root != r.changed
        assert r.proof == sha("".join(before + after for before, after in path))


def test_small_tables(spark):
    df = spark.createDataFrame([("a", 1, "x")], "source string, doc_id long, leaf string")
    assert merkle_manifest(df, "source", "doc_id", "leaf").select("leaf", "subroot", "root", "path").collect() == [("x", "x", "x", [])]
    assert merkle_manifest(df.limit(0), "source", "doc_id", "leaf").count() == 0
    same = spark.createDataFrame([("a", 1, "x")] * 3, "source string, doc_id long, leaf string")
    assert [r.root for r in merkle_manifest(same, "source", "doc_id", "leaf").collect()] == [sha("xxx")] * 3


def test_field_digests(spark):
    df = spark.createDataFrame([(7, "é", None), (None, "", "-")], "a long, b string, c string")
    got = [r[0] for r in df.select(digest_of_fields(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("1:72:é-"), sha("-0:1:-")]
