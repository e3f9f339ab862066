"""Tables read as streams of arriving files, and queries that stop when all has been processed."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from toponorm.sources import store, tables


# A micro-batch costs its state, its commit and a read of the lookup tables, however few rows it holds.
MAX_BYTES_PER_TRIGGER = 4 << 30


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """An input table read as a stream of arriving files, with its declared schema.

    A table stored as a folder of part files is streamed as it is; a table stored as a
    single file is streamed from its folder, filtered to that file's name. A micro-batch takes
    all files that have arrived, up to ``max_bytes_per_trigger``.
    """
    path = tables.table_path(data_dir, name)
    reader = spark.readStream.schema(tables.SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes_per_trigger)
    fs, hpath = store._hadoop_fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
