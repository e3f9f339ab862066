"""Global ranks without funnelling a table through one task.

``Window.orderBy(...)`` with no partitioning moves every row into a single partition.
Instead the table is range-partitioned on the order column (Spark samples the column
to pick balanced boundaries), each partition is numbered locally, and the local
numbers are shifted by the row counts of the partitions before it; those counts are one
row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: str, output: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``output``: the 1-based position of each row in ``order`` (ties broken
    arbitrarily; use a unique column for a deterministic result).

    The range-partitioned table is checkpointed to the shared checkpoint folder, so the
    partition a row lands in is fixed before the counts are taken.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, F.col(order))
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(F.col(order))
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(output, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_offset", "_local"))
