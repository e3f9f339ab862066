"""Exact nearest-neighbour join between a table of query vectors and a table of candidates.

For each query vector, the ``k`` candidates at the smallest Euclidean distance (or the
greatest cosine similarity), with no threshold. Distances are computed in double;
scores equal after rounding to 9 decimals tie, and ties go to the candidate that comes
first in the candidate order (by default the key, in byte order).

Two strategies give the same answers:

``broadcast``
    The candidate matrix has a checked size bound (rows times width times 8 bytes is
    within ``toponorm.nearest.maxBroadcastBytes``). It is shipped once to every executor
    and each query partition is scored in place with ``mapInPandas``: no shuffle of the
    query side at all.
``blocked``
    Beyond that bound, candidates are hashed into blocks and queries into blocks, and
    every (query block, candidate block) cell is scored by one ``cogroup`` task. Each
    cell holds a bounded number of rows on both sides, so no task ever receives all
    queries or all candidates. Cells emit their local winners only; a partial aggregate
    per query picks the global winner.

Inside a task the scores come from one matrix product per slice of queries, which
shortlists the candidates within a small tolerance of the best approximate score; the
shortlist is then rescored exactly (``sqrt(sum((q - c)^2))`` in double), so rounding
in the product never changes a result.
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
from toponorm.session import spread

# Each Python worker of an executor holds its own copy of a shipped matrix.
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024
DEFAULT_CELL_ROWS = 20_000
# Upper bound on the entries of one score matrix slice (queries x candidates).
SLICE_ENTRIES = 1 << 22
# Approximate scores within this margin of the best are rescored exactly.
SHORTLIST_TOLERANCE = 1e-6
TIE_DECIMALS = 9


def _as_matrix(vectors: Sequence, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Stack vectors into an n x d float64 matrix; returns it and a validity mask
    (false for null vectors and vectors of another width)."""
    n = len(vectors)
    if width is None:
        width = next((len(v) for v in vectors if v is not None), 0)
    valid = np.fromiter((v is not None and len(v) == width for v in vectors), dtype=bool, count=n)
    matrix = np.zeros((n, width), dtype=np.float64)
    if valid.any():
        matrix[valid] = np.stack([np.asarray(v, dtype=np.float64) for v, ok in zip(vectors, valid) if ok])
    return matrix, valid


def _vectors(values: Sequence, encoder=None) -> list:
    """Vectors as given, or the encoder's vectors of texts (null stays null)."""
    if encoder is None:
        return list(values)
    return [None if v is None else encoder(v) for v in values]


def score_top_k(queries: np.ndarray, valid: np.ndarray, cands: np.ndarray, k: int,
                metric: str = "l2") -> list[list[tuple[int, float]]]:
    """For each query row, its ``k`` best candidates as ``(candidate index, score)``.

    Candidates must be sorted in tie order: a lower index wins a tie. The score is the
    exact Euclidean distance (``l2``) or cosine similarity (``cosine``). Invalid query
    rows, and for cosine zero query vectors, get an empty list.
    """
    n, m = queries.shape[0], cands.shape[0]
    out: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    if m == 0 or n == 0:
        return out
    kk = min(k, m)
    c_sq = np.einsum("ij,ij->i", cands, cands)
    c_norm = np.sqrt(c_sq)
    step = max(1, SLICE_ENTRIES // max(m, 1))
    for start in range(0, n, step):
        stop = min(n, start + step)
        block = queries[start:stop]
        gram = block @ cands.T
        if metric == "l2" and kk == 1:
            # Half the squared distance but for the query's own norm orders candidates alike, in few passes.
            q_sq = np.einsum("ij,ij->i", block, block)
            part = np.subtract(c_sq / 2, gram, out=gram)
            best = np.sqrt(np.maximum(q_sq + 2.0 * part.min(axis=1), 0.0))
            shortlist = part <= (((best + SHORTLIST_TOLERANCE) ** 2 - q_sq) / 2)[:, None]
        elif metric == "l2":
            q_sq = np.einsum("ij,ij->i", block, block)
            approx = np.sqrt(np.maximum(q_sq[:, None] + c_sq[None, :] - 2.0 * gram, 0.0))
            kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
            shortlist = approx <= (kth + SHORTLIST_TOLERANCE)[:, None]
        elif metric == "cosine":
            q_norm = np.sqrt(np.einsum("ij,ij->i", block, block))
            with np.errstate(divide="ignore", invalid="ignore"):
                sims = gram / (q_norm[:, None] * c_norm[None, :])
            sims[:, c_norm == 0] = -np.inf
            sims[~np.isfinite(sims)] = -np.inf
            kth = -np.partition(-sims, kk - 1, axis=1)[:, kk - 1]
            shortlist = sims >= (kth - SHORTLIST_TOLERANCE)[:, None]
            shortlist &= np.isfinite(sims)
        else:
            raise ValueError(f"unknown metric {metric!r}")
        single = np.zeros(stop - start, dtype=bool)
        if kk == 1 and metric == "l2":
            # One shortlisted candidate: its exact distance for all such rows at once.
            single = (shortlist.sum(axis=1) == 1) & valid[start:stop]
            if single.any():
                winners = np.argmax(shortlist[single], axis=1)
                diff = cands[winners] - block[single]
                exact = np.sqrt(np.einsum("ij,ij->i", diff, diff))
                for r, ci, d in zip(np.flatnonzero(single), winners, exact):
                    out[start + r] = [(int(ci), float(d))]
        for r in range(stop - start):
            row = start + r
            if not valid[row] or single[r]:
                continue
            q = block[r]
            idx = np.flatnonzero(shortlist[r])
            if idx.size == 0:
                continue
            if metric == "l2":
                diff = cands[idx] - q
                exact = np.sqrt(np.einsum("ij,ij->i", diff, diff))
                key = np.round(exact, TIE_DECIMALS)
            else:
                qn = math.sqrt(float(np.dot(q, q)))
                if qn == 0.0:
                    continue
                exact = (cands[idx] @ q) / (c_norm[idx] * qn)
                key = -np.round(exact, TIE_DECIMALS)
            order = np.lexsort((idx, key))[:kk]
            out[row] = [(int(idx[o]), float(exact[o])) for o in order]
    return out


def _score_name(metric: str) -> str:
    return "distance" if metric == "l2" else "similarity"


def _result_schema(queries: DataFrame, query_cols: Sequence[str], key_type: T.DataType, metric: str) -> T.StructType:
    fields = [queries.schema[c] for c in query_cols]
    return T.StructType(fields + [
        T.StructField("rank", T.IntegerType()),
        T.StructField("key", key_type),
        T.StructField(_score_name(metric), T.DoubleType()),
    ])


def _candidate_stats(candidates: DataFrame, vector: str) -> tuple[int, int]:
    row = candidates.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(vector)).alias("w")).first()
    return int(row["n"]), int(row["w"] or 0)


def nearest(queries: DataFrame, candidates: DataFrame, *, query_cols: Sequence[str], query_vector: str = "embedding",
            key: str = "key", candidate_vector: str = "embedding", order: Sequence[str] | None = None,
            k: int = 1, metric: str = "l2", strategy: str = "auto", max_broadcast_bytes: int | None = None,
            cell_rows: int = DEFAULT_CELL_ROWS, query_encoder=None, candidate_encoder=None) -> DataFrame:
    """The ``k`` nearest candidates of every query.

    ``queries`` holds ``query_cols`` (the query's identity, carried to the output) and
    ``query_vector``. ``candidates`` holds ``key``, the tie-order columns ``order``
    (default: the key) and ``candidate_vector``; it must hold one row per key.

    With ``query_encoder`` (or ``candidate_encoder``), a function from text to vector,
    the vector column holds text instead, and vectors are computed inside the task that
    scores them: they are never materialised as a column or shipped between stages.

    Output: ``query_cols``, ``rank`` (1-based), ``key`` and ``distance`` (``l2``) or
    ``similarity`` (``cosine``). A query with no valid vector (null, wrong width, or zero
    under cosine) gets one row with rank, key and score null; without candidates, every query does.
    """
    spark = queries.sparkSession
    order = list(order or [key])
    if max_broadcast_bytes is None:
        max_broadcast_bytes = int(spark.conf.get("toponorm.nearest.maxBroadcastBytes", str(DEFAULT_MAX_BROADCAST_BYTES)))
    cand_cols = list(dict.fromkeys([key, *order]))
    cands = reused(candidates.select(*cand_cols, F.col(candidate_vector).alias("_vec")))
    qs = queries.select(*query_cols, F.col(query_vector).alias("_vec"))
    if candidate_encoder is None:
        n_cands, width = _candidate_stats(cands, "_vec")
    else:
        n_cands, width = cands.count(), len(candidate_encoder(""))
    if n_cands == 0:
        score = F.lit(None).cast("double").alias(_score_name(metric))
        return qs.select(*query_cols, F.lit(None).cast("int").alias("rank"), F.lit(None).cast(candidates.schema[key].dataType).alias("key"), score)
    if strategy == "auto":
        strategy = "broadcast" if n_cands * max(width, 1) * 8 <= max_broadcast_bytes else "blocked"
    schema = _result_schema(queries, query_cols, candidates.schema[key].dataType, metric)
    if strategy == "broadcast":
        # Distinct texts are few bytes, so Spark would merge them into one task just before
        # the most expensive step.
        return _nearest_broadcast(spread(qs), cands, query_cols, key, order, k, metric, schema, query_encoder, candidate_encoder)
    if strategy == "blocked":
        return _nearest_blocked(qs, cands, query_cols, key, order, k, metric, schema, n_cands, cell_rows,
                                query_encoder, candidate_encoder)
    raise ValueError(f"unknown strategy {strategy!r}")


def _encoded(df: DataFrame, encoder) -> DataFrame:
    """``df`` with the text in ``_vec`` replaced by its vector, computed once a row."""
    fields = [f for f in df.schema.fields if f.name != "_vec"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            vectors = [None if v is None else np.asarray(v, dtype=np.float64).tolist() for v in _vectors(pdf["_vec"], encoder)]
            yield pdf.assign(_vec=pd.Series(vectors, index=pdf.index, dtype=object))[[*(f.name for f in fields), "_vec"]]

    return reused(spread(df.select(*(f.name for f in fields), "_vec")).mapInPandas(
        run, T.StructType([*fields, T.StructField("_vec", T.ArrayType(T.DoubleType()))])))


def _sorted_candidates(pdf: pd.DataFrame, order: Sequence[str]) -> pd.DataFrame:
    # Python compares strings by code point, which is also UTF-8 byte order.
    return pdf.sort_values(list(order), kind="mergesort").reset_index(drop=True)


def _emit(pdf: pd.DataFrame, query_cols: Sequence[str], keys: Sequence, results, score: str) -> pd.DataFrame:
    ids, ranks, out_keys, scores = [], [], [], []
    for row, found in enumerate(results):
        if not found:
            ids.append(row)
            ranks.append(None)
            out_keys.append(None)
            scores.append(None)
            continue
        for rank, (ci, value) in enumerate(found, start=1):
            ids.append(row)
            ranks.append(rank)
            out_keys.append(keys[ci])
            scores.append(value)
    out = pdf.iloc[ids][list(query_cols)].reset_index(drop=True)
    out["rank"] = pd.array(ranks, dtype="Int32")
    out["key"] = pd.Series(out_keys, dtype=object)
    out[score] = pd.array(scores, dtype="Float64")
    return out


def _nearest_broadcast(qs, cands, query_cols, key, order, k, metric, schema, query_encoder=None,
                       candidate_encoder=None) -> DataFrame:
    spark = qs.sparkSession
    local = _sorted_candidates(cands.toPandas(), order)
    matrix, ok = _as_matrix(_vectors(local["_vec"], candidate_encoder))
    if not ok.all():
        raise ValueError("nearest: candidate vectors must be non-null and of one width")
    shipped = spark.sparkContext.broadcast((list(local[key]), matrix))
    score = _score_name(metric)
    query_cols = list(query_cols)

    def score_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, cand_matrix = shipped.value
        for pdf in batches:
            q, valid = _as_matrix(_vectors(pdf["_vec"], query_encoder), cand_matrix.shape[1])
            results = score_top_k(q, valid, cand_matrix, k, metric)
            yield _emit(pdf, query_cols, keys, results, score)

    return qs.mapInPandas(score_partition, schema)


def dealt_cells(cells: DataFrame, cell_cols: Sequence[str], n_cells: int) -> DataFrame:
    """``cells`` in as many partitions as there are cells, so that a task's memory follows the size of
    a cell and not their number."""
    partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(max(n_cells, partitions), *cell_cols)


def score_cells(q_cells: DataFrame, c_cells: DataFrame, cell_cols: Sequence[str], query_cols: Sequence[str],
                key: str, order: Sequence[str], k: int, metric: str) -> DataFrame:
    """Score every cell of a partition of the (query x candidate) space in one task each.

    ``q_cells`` holds ``cell_cols``, ``query_cols`` and ``_vec``; ``c_cells`` holds
    ``cell_cols``, ``key``, the ``order`` columns and ``_vec``. Each cell emits, per query,
    its local ``k`` best candidates as rows of ``query_cols, _invalid, _tie, <order>,
    _key, _score`` (``_invalid`` = 1 and nulls when the cell has no answer for the query).
    """
    query_cols = list(query_cols)
    order_cols = list(order)
    # Candidate columns get names of their own, so the two cogroup inputs never share a
    # column name, even when queries and candidates come from the same table.
    cand_names = {c: f"_c{i}" for i, c in enumerate(dict.fromkeys([key, *order_cols]))}
    c_side = c_cells.select(*cell_cols, *[F.col(c).alias(n) for c, n in cand_names.items()],
                            F.col("_vec").alias("_cvec"))
    local_fields = [q_cells.schema[c] for c in query_cols] + [
        T.StructField("_invalid", T.IntegerType()),
        T.StructField("_tie", T.DoubleType()),
        *[T.StructField(c, c_cells.schema[c].dataType) for c in order_cols],
        T.StructField("_key", c_cells.schema[key].dataType),
        T.StructField("_score", T.DoubleType()),
    ]
    names = [f.name for f in local_fields]
    order_internal = [cand_names[c] for c in order_cols]
    key_internal = cand_names[key]

    def score_cell(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty:
            return pd.DataFrame([], columns=names)
        if cpdf.empty:
            results = [[] for _ in range(len(qpdf))]
            order_values, keys = [], []
        else:
            cpdf = _sorted_candidates(cpdf, order_internal)
            cand_matrix, ok = _as_matrix(list(cpdf["_cvec"]))
            if not ok.all():
                raise ValueError("nearest: candidate vectors must be non-null and of one width")
            q, valid = _as_matrix(list(qpdf["_vec"]), cand_matrix.shape[1])
            results = score_top_k(q, valid, cand_matrix, k, metric)
            order_values = list(cpdf[order_internal].itertuples(index=False, name=None))
            keys = list(cpdf[key_internal])
        rows = []
        for ident, found in zip(qpdf[query_cols].itertuples(index=False, name=None), results):
            if not found:
                rows.append(list(ident) + [1, None] + [None] * len(order_cols) + [None, None])
                continue
            for ci, value in found:
                tie = round(value, TIE_DECIMALS) if metric == "l2" else -round(value, TIE_DECIMALS)
                rows.append(list(ident) + [0, tie] + list(order_values[ci]) + [keys[ci], value])
        return pd.DataFrame(rows, columns=names)

    grouped_q = q_cells.groupBy(*cell_cols)
    grouped_c = c_side.groupBy(*cell_cols)
    return grouped_q.cogroup(grouped_c).applyInPandas(score_cell, T.StructType(local_fields))


def merge_cells(local: DataFrame, query_cols: Sequence[str], order: Sequence[str], k: int, metric: str) -> DataFrame:
    """Global ``k`` best per query from the cells' local results (a partial aggregate)."""
    query_cols = list(query_cols)
    score = _score_name(metric)
    ranked = F.struct("_invalid", "_tie", *order, "_key", "_score")
    if k == 1:
        best = local.groupBy(*query_cols).agg(F.min(ranked).alias("_best"))
        ok = F.col("_best._invalid") == 0
        return best.select(*query_cols, F.when(ok, F.lit(1)).cast("int").alias("rank"),
                           F.when(ok, F.col("_best._key")).alias("key"),
                           F.when(ok, F.col("_best._score")).alias(score))
    merged = (local.groupBy(*query_cols)
              .agg(F.slice(F.array_sort(F.filter(F.collect_list(ranked), lambda s: s["_invalid"] == 0)), 1, k).alias("_top")))
    exploded = merged.select(*query_cols, F.posexplode_outer("_top").alias("_pos", "_hit"))
    return exploded.select(*query_cols, (F.col("_pos") + 1).cast("int").alias("rank"),
                           F.col("_hit._key").alias("key"), F.col("_hit._score").alias(score))


def _nearest_blocked(qs, cands, query_cols, key, order, k, metric, schema, n_cands, cell_rows, query_encoder=None,
                     candidate_encoder=None) -> DataFrame:
    qs = qs if query_encoder is None else _encoded(qs, query_encoder)
    cands = cands if candidate_encoder is None else _encoded(cands, candidate_encoder)
    n_queries = qs.count()
    cand_blocks = max(1, math.ceil(n_cands / cell_rows))
    query_blocks = max(1, math.ceil(n_queries / cell_rows))
    query_cols = list(query_cols)
    q_cells = (qs.withColumn("_qb", F.pmod(F.xxhash64(*query_cols), F.lit(query_blocks)).cast("int"))
               .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(cand_blocks - 1)))))
    c_cells = (cands.withColumn("_cb", F.pmod(F.xxhash64(key), F.lit(cand_blocks)).cast("int"))
               .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    cell_cols, n_cells = ["_qb", "_cb"], query_blocks * cand_blocks
    local = score_cells(dealt_cells(q_cells, cell_cols, n_cells), dealt_cells(c_cells, cell_cols, n_cells), cell_cols,
                        query_cols, key, order, k, metric)
    return merge_cells(local, query_cols, order, k, metric)
