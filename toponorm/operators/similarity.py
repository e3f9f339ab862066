"""Exact similarity self-join: all pairs of keys whose vectors lie within a radius.

Keys are hashed into ``B`` blocks and every unordered block pair (i <= j) is one cell,
scored by one ``cogroup`` task: block i's rows on one side, block j's on the other.
A key is sent to the ``B`` cells that involve its block, so each task sees two bounded
blocks; it computes their distances in a matrix product and emits only the pairs within
the radius (rescored exactly), never the full set of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toponorm.operators.nearest import SHORTLIST_TOLERANCE, _as_matrix, dealt_cells

DEFAULT_BLOCK_ROWS = 20_000
# Rows of a block compared at once: the distance matrix of a slice holds at most this many
# times the rows of a block.
SLICE_ROWS = 256


def pairs_within(candidates: DataFrame, radius: float, *, key: str = "key", vector: str = "embedding",
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Unordered pairs of different keys at Euclidean distance at most ``radius``:
    ``key_a`` (the smaller key in byte order), ``key_b``, ``distance``."""
    cands = candidates.select(F.col(key).alias("_key"), F.col(vector).alias("_vec"))
    n = cands.count()
    blocks = max(1, math.ceil(n / block_rows))
    with_block = cands.withColumn("_b", F.pmod(F.xxhash64("_key"), F.lit(blocks)).cast("int"))
    left = with_block.select(F.col("_b").alias("_i"), F.explode(F.sequence("_b", F.lit(blocks - 1))).alias("_j"),
                             "_key", "_vec")
    # The right side gets its own column names: both sides come from one table, and
    # distinct names keep the two inputs of the cogroup apart.
    right = with_block.select(F.explode(F.sequence(F.lit(0), "_b")).alias("_i"), F.col("_b").alias("_j"),
                              F.col("_key").alias("_rkey"), F.col("_vec").alias("_rvec"))
    key_type = candidates.schema[key].dataType
    schema = T.StructType([T.StructField("key_a", key_type), T.StructField("key_b", key_type),
                           T.StructField("distance", T.DoubleType())])

    def score_cell(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return pd.DataFrame([], columns=["key_a", "key_b", "distance"])
        a, a_ok = _as_matrix(list(lpdf["_vec"]))
        b, b_ok = _as_matrix(list(rpdf["_rvec"]), a.shape[1])
        a_sq = np.einsum("ij,ij->i", a, a)
        b_sq = np.einsum("ij,ij->i", b, b)
        close = []
        for at in range(0, len(a), SLICE_ROWS):
            part = slice(at, at + SLICE_ROWS)
            approx = np.sqrt(np.maximum(a_sq[part, None] + b_sq[None, :] - 2.0 * (a[part] @ b.T), 0.0))
            rows, columns = np.nonzero(approx <= radius + SHORTLIST_TOLERANCE)
            close.append((rows + at, columns))
        rows_a, rows_b = (np.concatenate(side) for side in zip(*close))
        ka, kb = list(lpdf["_key"]), list(rpdf["_rkey"])
        out = []
        for i, j in zip(rows_a, rows_b):
            if not (a_ok[i] and b_ok[j]) or ka[i] == kb[j]:
                continue
            lo, hi = (ka[i], kb[j]) if ka[i] < kb[j] else (kb[j], ka[i])
            if int(lpdf["_i"].iat[0]) == int(lpdf["_j"].iat[0]) and ka[i] > kb[j]:
                continue
            diff = a[i] - b[j]
            dist = float(np.sqrt(np.dot(diff, diff)))
            if dist <= radius:
                out.append((lo, hi, dist))
        return pd.DataFrame(out, columns=["key_a", "key_b", "distance"])

    left, right = (dealt_cells(side, ["_i", "_j"], blocks * (blocks + 1) // 2) for side in (left, right))
    return (left.groupBy("_i", "_j").cogroup(right.groupBy("_i", "_j"))
            .applyInPandas(score_cell, schema))
