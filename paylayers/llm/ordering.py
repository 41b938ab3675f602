"""Exact row numbers and running sums over a whole table, without one task that sees all rows.

The table is range-partitioned by its order. Every partition is numbered by itself, and what the
partitions before it hold is added from one total per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylayers.session import checkpoint_root

# monotonically_increasing_id() holds the partition above this many bits for the row's position.
_POSITION_BITS = 33


def numbered(rows: DataFrame, order: list[str], size: str | None = None) -> DataFrame:
    """``rows`` with position (from 0, gapless) in the given order.

    With ``size``, the name of a long column, also bytes_before, the sum over all earlier rows,
    and bytes_total, the sum over all rows. Rows that tie in ``order`` get some order of their own.
    Columns of ``rows`` must not be named like the new ones.
    """
    checkpoint_root(rows.sparkSession)
    placed = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_serial", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_serial", _POSITION_BITS))
        .checkpoint()
    )
    amount = F.col(size) if size else F.lit(0)
    totals = placed.groupBy("_part").agg(F.count("*").alias("n"), F.sum(amount).alias("bytes"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_rows_earlier"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes_earlier"),
        F.sum("bytes").over(everything).alias("bytes_total"),
    )
    # One row per partition, so the broadcast is bounded by the partition count.
    joined = placed.join(F.broadcast(offsets), "_part").withColumn(
        "position", F.col("_rows_earlier") + F.col("_serial").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    if not size:
        return joined.select(*rows.columns, "position")
    so_far = Window.partitionBy("_part").orderBy("_serial").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_bytes_earlier") + F.coalesce(F.sum(size).over(so_far), F.lit(0))
    return joined.withColumn("bytes_before", before).select(*rows.columns, "position", "bytes_before", "bytes_total")
