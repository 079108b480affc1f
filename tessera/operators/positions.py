"""Global row positions without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` across the whole table.

    The table is range-partitioned and sorted within partitions; each row's
    index inside its partition comes from ``monotonically_increasing_id`` and
    each partition's offset from the per-partition counts, which are one small
    row per partition. The sorted table is checkpointed first so the range
    boundaries, drawn by sampling, are fixed once for both passes.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mid", F.monotonically_increasing_id()))
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["__pid"]):
        offsets.append((row["__pid"], running))
        running += row["__n"]
    off_df = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __off long")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (ordered.join(F.broadcast(off_df), "__pid")
            .withColumn(name, F.col("__off") + local)
            .drop("__pid", "__mid", "__off"))
