"""Global positions for sorted output without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned and sorted, the result is
checkpointed so partition boundaries are fixed, each partition's row count
is taken, and a position is the rows before its partition plus its index
inside it.  Only the per-partition counts (one row per partition, a bound
known in advance) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` in ``order`` with a 1-based ``position`` column, rows in order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count("*").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_pid", "_offset")
    )
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + index + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def with_position_in_group(df: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """Like ``with_position``, numbering rows 1, 2, ... within each ``group``.

    A group may span several range partitions; its offset in a partition is
    the count of its rows in the partitions before.  The offset table has one
    row per (partition, group) pair present.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [F.col(group).asc_nulls_first(), *order]
    ordered = df.repartitionByRange(parts, *full).sortWithinPartitions(*full).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid", group)
        .agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_pid", group, "_offset", "_first")
    )
    return (
        tagged.join(offsets, ["_pid", group])
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset", "_first")
    )
