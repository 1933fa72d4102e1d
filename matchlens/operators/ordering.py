"""Dense 1-based numbering of a whole DataFrame in a global order, without one-task windows.

An unpartitioned ``row_number`` window moves every row into a single task. Here
the rows are range-partitioned by a distributed sort, each partition counts its
rows, and a running offset per partition (one row per partition, so its size is
bounded by the partition count, not by the data) turns the in-partition
position into the global number. The sorted rows are checkpointed first so that
both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def sequence_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a column ``name`` numbering its rows 1, 2, ... in ``order`` (which must be total)."""
    checkpoint_dir(df.sparkSession)
    ordered = (
        df.sort(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    seq = (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("int")
    return numbered.withColumn(name, seq).drop("_pid", "_mid", "_offset", "_first")
