"""Small summaries of the active cards, which can be combined for any time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylayers.functions.time import HOUR_US, MINUTE_US, floor_time

# 2 to this power registers: at most 8 KB a summary, and a standard error near 1.2%.
PRECISION = 13


def card_sketches(silver_rows: DataFrame, precision: int = PRECISION) -> DataFrame:
    """minute_start and cards, a HyperLogLog summary of the cards active in that minute.

    A minute whose payments have no card gets an empty summary. Payments without a readable
    event_time are left out, as in gold.
    """
    # The summary skips empty text, which is a card id like any other; its hash isn't skipped.
    card = F.when(F.col("card_id").isNotNull(), F.xxhash64("card_id"))
    return (
        silver_rows.where(F.col("event_time").isNotNull())
        .groupBy(floor_time("event_time", MINUTE_US).alias("minute_start"))
        .agg(F.hll_sketch_agg(card, precision).alias("cards"))
    )


def combined(sketches: DataFrame, unit_us: int) -> DataFrame:
    """Summaries of longer units from those of minutes: start and cards."""
    return sketches.groupBy(floor_time("minute_start", unit_us).alias("start")).agg(F.hll_union_agg("cards").alias("cards"))


def cards_in_ranges(sketches: DataFrame, unit_us: int = HOUR_US) -> DataFrame:
    """Estimated distinct cards from the start of one unit to the end of the same or a later one.

    One row per pair of units that have summaries: first, last and cards. Every range adds one
    summary to the range before it, so the work grows with the number of answers, not of payments.
    """
    units = combined(sketches, unit_us)
    # One short row per unit; the summaries themselves are not sorted in one task.
    numbers = units.select("start", F.row_number().over(Window.orderBy("start")).alias("n"))
    starts = numbers.select(F.col("n").alias("first_n"), F.col("start").alias("first"))
    begun = units.join(numbers, "start").withColumn("first_n", F.explode(F.sequence(F.lit(1), F.col("n"))))
    so_far = Window.partitionBy("first_n").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = begun.select("first_n", F.col("start").alias("last"), F.hll_union_agg("cards").over(so_far).alias("cards"))
    return ranges.join(starts, "first_n").select("first", "last", F.hll_sketch_estimate("cards").alias("cards"))
