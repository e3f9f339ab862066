"""Approximate nearest-neighbour matching with an inverted-file (IVF) index and a
certified error bound.

Index: ``n_lists`` candidates, picked by a hash of their key, serve as list centroids;
every candidate joins the list of its nearest centroid, and each list records its
radius (the largest member-to-centroid distance).

Search: a query probes its ``n_probe`` nearest lists and is scored exactly against
their members only. By the triangle inequality, no member of an unprobed list ``L`` is
closer than ``|q - centroid_L| - radius_L``; the smallest such value over the unprobed
lists is a lower bound ``lb`` on everything the query skipped. A hit at distance ``d``
is accepted when ``d <= slack * lb`` (with ``slack = 1`` it is then an exact nearest
neighbour; with ``slack > 1`` it is within that factor of the true nearest). Queries
whose hit cannot be accepted fall back to the exact join, so the bound holds for every
query and nothing is dropped or capped.

Scoring reuses the cell machinery of ``toponorm.operators.nearest``: a cell is (list,
query block), so a popular list is split across tasks instead of gathering every query
that probes it. Centroids and radii are one row per list and are shipped to the
executors; they are bounded by ``n_lists``.

An index only pays off when the candidates are too many to ship whole: below the
broadcast budget of the exact join, ``approx_nearest`` searches exactly instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.operators.joins import reused
from toponorm.operators.nearest import (DEFAULT_CELL_ROWS, DEFAULT_MAX_BROADCAST_BYTES, _as_matrix, merge_cells,
                                       nearest, score_cells)

BOUND_TOLERANCE = 1e-6


def build_index(candidates: DataFrame, n_lists: int | None = None,
                key: str = "key") -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Assign candidates (``key``, ``_vec``) to lists. Returns the candidates with their
    list (``key, _vec, _list``), the centroid matrix and the list radii."""
    spark = candidates.sparkSession
    n_cands = candidates.count()
    if n_cands == 0:
        raise ValueError("approx_nearest: the candidate table is empty")
    n_lists = min(n_cands, n_lists or max(1, int(round(math.sqrt(n_cands)))))
    picked = (candidates.orderBy(F.xxhash64(key), F.col(key)).limit(n_lists)
              .select(F.col("_vec").alias("centroid")).collect())
    centroids = spark.createDataFrame([(i, row["centroid"]) for i, row in enumerate(picked)],
                                      "list int, centroid array<double>")
    members = candidates.select(F.col(key).alias("_member"), "_vec")
    assigned = nearest(members, centroids.withColumnRenamed("list", "key"), query_cols=["_member"],
                       query_vector="_vec", candidate_vector="centroid")
    assigned = reused(assigned.select("_member", F.col("key").alias("_list"), F.col("distance").alias("_to_centroid")))
    radii = np.zeros(n_lists, dtype=np.float64)
    for row in assigned.groupBy("_list").agg(F.max("_to_centroid").alias("radius")).collect():
        radii[int(row["_list"])] = float(row["radius"])
    matrix, _ = _as_matrix([row["centroid"] for row in picked])
    listed = candidates.join(assigned.select(F.col("_member").alias(key), "_list"), key, "inner")
    return listed, matrix, radii


def _probe_schema(queries: DataFrame, query_cols: Sequence[str]) -> T.StructType:
    return T.StructType([queries.schema[c] for c in query_cols] + [
        T.StructField("_vec", T.ArrayType(T.DoubleType())),
        T.StructField("_probes", T.ArrayType(T.IntegerType())),
        T.StructField("_lb", T.DoubleType()),
    ])


def approx_nearest(queries: DataFrame, candidates: DataFrame, *, query_cols: Sequence[str], key: str = "key",
                   query_vector: str = "embedding", candidate_vector: str = "embedding",
                   n_lists: int | None = None, n_probe: int = 4, slack: float = 1.0,
                   cell_rows: int = DEFAULT_CELL_ROWS, strategy: str = "auto") -> DataFrame:
    """Nearest candidate of each query, within ``slack`` times the true nearest distance:
    ``query_cols, key, distance`` (the true distance to the returned key). With the default
    of 1, the index's hits are proven exact and all other queries are searched exactly.

    ``strategy="auto"`` searches exactly when the candidate matrix fits the broadcast
    budget of the exact join (``toponorm.nearest.maxBroadcastBytes``): one pass over a
    shipped matrix is then cheaper than building and probing an index, and its answers
    are within any bound. Larger candidate sets use the index; ``strategy="index"``
    always does.
    """
    query_cols = list(query_cols)
    cands = reused(candidates.select(key, F.col(candidate_vector).cast("array<double>").alias("_vec")))
    if strategy == "auto":
        budget = int(queries.sparkSession.conf.get("toponorm.nearest.maxBroadcastBytes", str(DEFAULT_MAX_BROADCAST_BYTES)))
        stats = cands.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_vec")).alias("w")).first()
        if stats["n"] and stats["n"] * max(stats["w"] or 1, 1) * 8 <= budget:
            found = nearest(queries, cands.withColumnRenamed(key, "key"), query_cols=query_cols,
                            query_vector=query_vector, candidate_vector="_vec", strategy="broadcast")
            return found.select(*query_cols, "key", "distance")
    listed, centroid_matrix, radii = build_index(cands, n_lists, key)
    n_lists = centroid_matrix.shape[0]
    n_probe = max(1, min(n_probe, n_lists))
    shipped = queries.sparkSession.sparkContext.broadcast((centroid_matrix, radii))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centers, list_radii = shipped.value
        for pdf in batches:
            q, valid = _as_matrix(list(pdf["_vec"]), centers.shape[1])
            q_sq = np.einsum("ij,ij->i", q, q)
            c_sq = np.einsum("ij,ij->i", centers, centers)
            dist = np.sqrt(np.maximum(q_sq[:, None] + c_sq[None, :] - 2.0 * (q @ centers.T), 0.0))
            probes = np.argsort(dist, axis=1, kind="stable")[:, :n_probe]
            bound = dist - list_radii[None, :] - BOUND_TOLERANCE
            np.put_along_axis(bound, probes, np.inf, axis=1)
            lower = bound.min(axis=1)
            out = pdf[query_cols].copy()
            out["_vec"] = pdf["_vec"]
            out["_probes"] = [p.tolist() if ok else [] for p, ok in zip(probes, valid)]
            out["_lb"] = lower
            yield out

    qs = queries.select(*query_cols, F.col(query_vector).cast("array<double>").alias("_vec"))
    probed = reused(qs.mapInPandas(probe, _probe_schema(queries, query_cols)))

    n_queries = probed.count()
    query_blocks = max(1, math.ceil(n_queries * n_probe / max(n_lists, 1) / cell_rows))
    q_cells = (probed.select(*query_cols, "_vec", F.explode("_probes").alias("_list"))
               .withColumn("_qb", F.pmod(F.xxhash64(*query_cols), F.lit(query_blocks)).cast("int")))
    c_cells = listed.withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    local = score_cells(q_cells, c_cells, ["_list", "_qb"], query_cols, key, [key], 1, "l2")
    found = merge_cells(local, query_cols, [key], 1, "l2")

    bounded = found.join(probed.select(*query_cols, "_lb"), query_cols, "inner")
    accepted = bounded.where(F.col("key").isNotNull()
                             & (F.col("distance") <= F.lit(slack) * F.col("_lb")))
    accepted = reused(accepted.select(*query_cols, "key", "distance"))
    rest = probed.select(*query_cols, "_vec").join(accepted.select(*query_cols), query_cols, "left_anti")
    exact = nearest(rest, cands.withColumnRenamed(key, "key"), query_cols=query_cols, query_vector="_vec",
                    candidate_vector="_vec")
    return accepted.unionByName(exact.select(*query_cols, "key", "distance"))
