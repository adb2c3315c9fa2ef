"""Distributed global positions (1..n) in a sort order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    Rows are range-partitioned and sorted by the order (a distributed sort);
    the sorted frame is checkpointed so that its partitioning is fixed, each
    partition's row count is aggregated (one small row per partition), and a
    row's position is its partition's offset plus its place inside the
    partition. No step brings all rows into one task. ``order`` must be a
    total order (end it with a unique key) for the positions to be
    deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # One offset row per partition: bounded by the partition count.
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.select((F.col("_offset") + local + 1).alias(name), *df.columns)
