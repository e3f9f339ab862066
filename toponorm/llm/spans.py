"""Cutting byte spans out of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _merged(spans: list[dict], least: int) -> list[dict]:
    """Overlapping and adjoining spans as one; those under ``least`` bytes are left out."""
    merged: list[dict] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if merged and start <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], stop)
        else:
            merged.append({"start": start, "stop": stop})
    return [span for span in merged if span["stop"] - span["start"] >= least]


def _cut_out(least: int):
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                gone = _merged(spans.as_py() or [], least)
                edges = [0, *(edge for one in gone for edge in (one["start"], one["stop"])), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(gone)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()),
                                              pa.array(removed, pa.list_(span))], names=["doc_id", "kept", "removed"])
    return run


def without_spans(source: DataFrame, spans: DataFrame, least: int = 0) -> DataFrame:
    """``source`` (``row_key``, ``doc_id``, ``text``) without the bytes of ``spans`` (``row_key``,
    ``start``, ``stop``), where these make up runs of at least ``least`` bytes: ``doc_id``, the
    ``kept`` bytes and the ``removed`` runs."""
    by_row = spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return (source.join(by_row, "row_key", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut_out(least), "doc_id long, kept binary, removed array<struct<start: long, stop: long>>"))
