"""Dense 1-based numbering of rows in a total order, without a single-partition window.

Rows are range-partitioned and sorted on the order keys; each partition
numbers its own rows, and per-partition offsets (one row per partition and
group, so bounded by the partition count times the groups a partition spans)
turn local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def totals_before(df: DataFrame, order: Sequence[Column], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows that come earlier in
    ``order``, whose keys must be a total order."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(partitions, *order).withColumn("_pid", F.spark_partition_id()))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy("_pid").agg(F.sum(weight).alias("_sum"))  # one row per partition
    offsets = F.broadcast(pieces.select("_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_off")))
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_in", F.coalesce(F.sum(weight).over(within), F.lit(0))).join(offsets, "_pid")
            .withColumn(name, F.col("_off") + F.col("_in")).drop("_pid", "_in", "_off"))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "n",
                partitions: int | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` (keys must be a
    total order), counted within each ``partition_by`` group when given."""
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in partition_by]
    ranged = (
        df.repartitionByRange(partitions, *groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
    )
    ranged = materialize(ranged)
    keys = ["_pid", *partition_by]
    pieces = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    # Rows before this piece within its group: earlier partitions only (pieces are contiguous).
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*keys, "_first",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    if not partition_by:
        # One row per partition: the broadcast side is bounded by `partitions`.
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, [ranged[k].eqNullSafe(offsets[k]) for k in keys])
    joined = joined.select(ranged["*"], offsets["_first"], offsets["_off"])
    return (joined.withColumn(name, F.col("_off") + (F.col("_pos") - F.col("_first")) + 1)
            .drop("_pid", "_pos", "_first", "_off"))
