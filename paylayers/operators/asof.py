"""As-of join: beside each payment, what was published about its card before it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylayers.functions.time import MINUTE_US, floor_time


def with_last_window(payments: DataFrame, gold: DataFrame, chunk_us: int = 10 * MINUTE_US) -> DataFrame:
    """``payments`` with window_end, txn_count and sum_amount of the card's newest ended gold window.

    A window counts for payments whose kafka_ts is at or after its end. Of windows with one end, the
    one with most payments counts, then the largest amount (NaN highest, NULL lowest). Payments
    without card or window get NULLs.

    Both tables are merged in time order, per card and ``chunk_us`` of time, so a busy card is spread
    over many tasks. What a chunk needs from earlier ones is one row per card and chunk.
    """
    ended = F.struct("window_end", "txn_count", "sum_amount")
    best = gold.where(F.col("card_id").isNotNull()).groupBy("card_id", "window_end").agg(F.max(ended).alias("ended"))
    windows = best.select("card_id", F.col("window_end").alias("at"), F.lit(None).cast(_row_type(payments)).alias("payment"), "ended")
    known = payments.where(F.col("card_id").isNotNull())
    arrivals = known.select("card_id", F.col("kafka_ts").alias("at"), F.struct("*").alias("payment"), F.lit(None).alias("ended"))
    merged = windows.union(arrivals).withColumn("chunk", floor_time("at", chunk_us))

    # A window that ends when a payment arrives comes before it.
    so_far = Window.partitionBy("card_id", "chunk").orderBy("at", F.col("payment").isNotNull()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = merged.withColumn("last", F.max("ended").over(so_far)).where(F.col("payment").isNotNull())
    earlier = Window.partitionBy("card_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy("card_id", "chunk").agg(F.max("ended").alias("newest")).select(
        "card_id", "chunk", F.max("newest").over(earlier).alias("carried")
    )
    found = inside.join(carried, ["card_id", "chunk"]).select("payment.*", F.coalesce("last", "carried").alias("last"))
    nameless = payments.where(F.col("card_id").isNull()).withColumn("last", F.lit(None).cast(found.schema["last"].dataType))
    return found.union(nameless).select(*payments.columns, "last.window_end", "last.txn_count", "last.sum_amount")


def _row_type(rows: DataFrame):
    return rows.select(F.struct("*").alias("row")).schema["row"].dataType
