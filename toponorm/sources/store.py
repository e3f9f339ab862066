"""Committed tables: how the jobs write their outputs so that readers never see half a write.

A table location is a folder of *batches*. Each write goes into a new batch folder
named by its commit time, and Spark's output committer marks the batch complete with
a ``_SUCCESS`` file when the job commits. Readers only ever look at complete batches:

- a *snapshot* table (a dictionary, an enriched result) is its newest complete batch,
  so a new write replaces the old one for every reader at the moment it commits;
- an *append* table (a quarantine log, a resumable output) is the union of its
  complete batches.

A run that stops during a write leaves a batch without ``_SUCCESS``, which readers
ignore, so the next run simply writes again. Nothing here deletes a batch it did not
create in the same call; older batches stay until the owner of the location prunes
them.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _new_batch_name() -> str:
    return f"batch={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_batches(spark: SparkSession, location: str) -> list[str]:
    """Paths of the complete batches of a table, oldest first."""
    fs, root = _hadoop_fs(spark, location)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    batches = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        if not name.startswith("batch="):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
            batches.append(posixpath.join(location, name))
    return sorted(batches)


def has_committed(spark: SparkSession, location: str) -> bool:
    return bool(committed_batches(spark, location))


def commit(df: DataFrame, location: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new complete batch of the table at ``location``; return its path.

    If the write fails, the batch folder this call created is removed and the error
    propagates; earlier batches are untouched.
    """
    spark = df.sparkSession
    batch = posixpath.join(location, _new_batch_name())
    try:
        df.write.format(fmt).options(**options).mode("errorifexists").save(batch)
    except Exception:
        fs, hpath = _hadoop_fs(spark, batch)
        if fs.exists(hpath):
            fs.delete(hpath, True)
        raise
    return batch


def committed_tags(spark: SparkSession, location: str) -> set[str]:
    """Tags of the batches that ``commit_once`` completed."""
    prefix = "batch=tag-"
    names = map(posixpath.basename, committed_batches(spark, location))
    return {name.removeprefix(prefix).rpartition("-")[0] for name in names if name.startswith(prefix)}


def commit_once(df: DataFrame, location: str, tag: str, fmt: str = "parquet", **options: str) -> str | None:
    """Commit ``df`` as the batch for ``tag`` unless a complete batch for ``tag`` exists.

    Streaming sinks call this with the micro-batch id: a batch replayed after a restart
    finds its earlier commit and writes nothing, so every batch lands exactly once.
    Returns the new batch path, or None when the tag was already committed.
    """
    prefix = f"batch=tag-{tag}-"
    if any(posixpath.basename(b).startswith(prefix) for b in committed_batches(df.sparkSession, location)):
        return None
    spark = df.sparkSession
    batch = posixpath.join(location, f"{prefix}{uuid.uuid4().hex[:8]}")
    try:
        df.write.format(fmt).options(**options).mode("errorifexists").save(batch)
    except Exception:
        fs, hpath = _hadoop_fs(spark, batch)
        if fs.exists(hpath):
            fs.delete(hpath, True)
        raise
    return batch


def read_snapshot(spark: SparkSession, location: str, schema: T.StructType | None = None,
                  fmt: str = "parquet") -> DataFrame | None:
    """The newest complete batch of a snapshot table, or None when nothing is committed."""
    batches = committed_batches(spark, location)
    if not batches:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(batches[-1])


def read_appended(spark: SparkSession, location: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """All complete batches of an append table (empty with ``schema`` when there are none)."""
    batches = committed_batches(spark, location)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(batches)


def replace_snapshot(df: DataFrame, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Commit ``df`` as the table's new snapshot and return the committed rows.

    Reading back from storage cuts the lineage, so later steps reuse the written rows
    instead of recomputing the plan.
    """
    commit(df, location)
    return read_snapshot(df.sparkSession, location, schema or df.schema)
