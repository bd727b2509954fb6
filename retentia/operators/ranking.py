"""Global ranking without funnelling every row through one task.

``row_number()`` over a window with no partition moves all rows into a
single partition.  Instead the rows are range-partitioned and sorted by the
ranking keys, each row gets its position inside its partition, and the
partition sizes (one small row per partition) are turned into offsets.  The
sorted frame is checkpointed to the session's checkpoint folder first so the
positions and the partition sizes are read from the very same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.session import shared_scratch

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def global_rank(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None, running: Mapping[str, str] | None = None
) -> DataFrame:
    """``df`` with a 1-based ``rank_col`` following ``order`` (which must be total).

    ``running`` names further columns to add, each with the column whose values it
    sums up to and including the row.
    """
    spark, running = df.sparkSession, running or {}
    shared_scratch(spark, "rank")  # makes sure a checkpoint folder is set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_pos"),
    ).checkpoint(eager=True)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"), *[F.sum(c).alias(f"_sum_{name}") for name, c in running.items()])
    earlier = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sizes.columns if c != "_pid"]
    # One row per partition: a broadcast bounded by the partition count.
    ranked = positioned.join(F.broadcast(sizes.select("_pid", *earlier)), "_pid")
    within = Window.partitionBy("_pid").orderBy("_pos")
    for name, c in running.items():
        ranked = ranked.withColumn(name, F.col(f"_sum_{name}") + F.coalesce(F.sum(c).over(within), F.lit(0)))
    ranked = ranked.withColumn(rank_col, (F.col("_size") + F.col("_pos") + F.lit(1)).cast("bigint"))
    return ranked.drop("_pid", "_pos", "_size", *[f"_sum_{name}" for name in running])
