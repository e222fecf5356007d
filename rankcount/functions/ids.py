"""Consecutive ids without a global window.

``row_number()`` over an unpartitioned window sends every row to one task.
Instead rows are range-partitioned on the ordering keys, sorted within each
partition, and numbered by partition offset plus position: the per-partition
counts are one row per partition, so only they are combined in order.  The
numbered rows are checkpointed at once, because a recomputed range shuffle
could place ties differently; the ordering keys should be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcount.functions.lineage import cut


def assign_consecutive(
    df: DataFrame, order: list[Column], start: Column | int, name: str, partitions: int | None = None
) -> DataFrame:
    """``df`` with column ``name`` = start, start + 1, ... in ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pos = cut(ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    counts = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    begin = F.lit(start) if isinstance(start, int) else start
    return (
        pos.join(F.broadcast(offsets.select("_pid", "_off", "_base")), "_pid")
        .withColumn(name, (begin + F.col("_off") + F.col("_mid") - F.col("_base")).cast("long"))
        .drop("_pid", "_mid", "_off", "_base")
    )
