"""Intermediate tables of multi-step operators, in the shared folder of the cluster.

A written table cuts the lineage: a step that loses an executor reads the table again
instead of recomputing all that came before, and the shuffle files behind it can go.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from toponorm.session import job_dir, ship_package

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Within this, the session has another value of one of its settings."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def freed_shuffles(spark: SparkSession):
    """Within this, Spark removes the shuffle files of a query as soon as it has ended."""
    return setting(spark, FREE_SHUFFLES, "true")


def small_batches(spark: SparkSession, rows: int):
    """Within this, Python gets at most ``rows`` rows at once. Both sides of the pipe hold a batch
    or two, so rows with long texts or lists take less memory."""
    return setting(spark, BATCH_ROWS, str(rows))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of an operator, in the shared folder of the cluster."""
    return job_dir(spark, "work", f"{name}-{uuid.uuid4().hex}")


class WorkTables:
    """Tables that one run of an operator writes for its own later steps."""

    def __init__(self, spark: SparkSession, name: str):
        ship_package(spark)
        self.spark = spark
        self.folder = new_folder(spark, name)
        self.paths: dict[str, str] = {}

    def keep(self, name: str, df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
        """Write ``df`` and return the written rows. A task holds a whole row group when it writes
        or reads, so tables with long rows take less memory with smaller ones."""
        path = f"{self.folder}/{name}"
        options = {} if row_group_bytes is None else {"parquet.block.size": row_group_bytes}
        with freed_shuffles(self.spark):
            df.write.options(**options).parquet(path)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """The rows of a table that this run wrote."""
        return self.spark.read.parquet(self.paths[name])

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
