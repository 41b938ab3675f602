"""Patterns in the order of payments: cards that are tried out, and declines that become frequent.

Both work through time in pieces that run in parallel, so a busy card or merchant isn't one task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylayers.functions.time import MINUTE_US

TRIED = (
    "partition int, offset bigint, card_id string, us bigint, currency string, amount double, "
    "decline_partition int, decline_offset bigint, small_partition int, small_offset bigint"
)


class _TriedCard:
    """One card's payments in order: the small payments before its latest decline, by currency.

    Amounts are given as the least that a large payment must have. Of small payments in one currency, only those are kept that no later one undercuts, so amounts
    rise with time and the latest that fits is found by bisection.
    """

    def __init__(self):
        self.decline, self.before, self.since = None, {}, []

    def add_decline(self, place: tuple) -> None:
        for currency, amount, us, small in self.since:
            amounts, payments = self.before.setdefault(currency, ([], []))
            while amounts and amounts[-1] >= amount:
                amounts.pop()
                payments.pop()
            amounts.append(amount)
            payments.append((us, small))
        self.decline, self.since = place, []

    def add_payment(self, place: tuple, us: int, currency: str, amount: float) -> None:
        self.since.append((currency, amount, us, place))

    def small_before(self, currency: str, largest: float, earliest: int) -> tuple | None:
        amounts, payments = self.before.get(currency, ((), ()))
        fits = bisect_right(amounts, largest) - 1
        return payments[fits][1] if fits >= 0 and payments[fits][0] >= earliest else None


def tried_cards(silver_rows: DataFrame, within_us: int = 10 * MINUTE_US, factor: float = 20) -> DataFrame:
    """Large approved payments that follow a decline and, before it, a small approved payment.

    All three are of one card within ``within_us``; small and large share a currency, and ``factor``
    times the small amount is at most the large one. One row per large payment, with its latest
    decline and the latest small payment before that. Ties in event_time go by partition and offset.

    A card's payments are cut into pieces of ``within_us``. Each piece also gets the payments of the
    one before, which is as far as a pattern reaches back.
    """
    rows = silver_rows.where(
        F.col("card_id").isNotNull() & F.col("event_time").isNotNull() & F.col("status").isin("APPROVED", "DECLINED")
    ).select("card_id", F.unix_micros("event_time").alias("us"), "partition", "offset", "status", "currency", "amount")
    piece = F.floor(F.col("us") / within_us)
    pieces = rows.select("*", F.explode(F.array(piece, piece + 1)).alias("piece"), piece.alias("own"))
    order = ["card_id", "piece", "us", "partition", "offset"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, card = None, _TriedCard()
        for pdf in batches:
            found = []
            for r in pdf.itertuples(index=False):
                if current != (r.card_id, r.piece):
                    current, card = (r.card_id, r.piece), _TriedCard()
                place = (r.partition, r.offset)
                if r.status == "DECLINED":
                    card.add_decline(place)
                elif r.currency is not None and 0 < r.amount < float("inf"):
                    small = card.small_before(r.currency, r.amount, r.us - within_us) if r.piece == r.own else None
                    if small:
                        found.append((*place, r.card_id, r.us, r.currency, r.amount, *card.decline, *small))
                    card.add_payment(place, r.us, r.currency, r.amount * factor)
            yield pd.DataFrame(found, columns=[c.split()[0] for c in TRIED.split(", ")])

    found = pieces.repartition("card_id", "piece").sortWithinPartitions(*order).mapInPandas(search, TRIED)
    return found.withColumn("us", F.timestamp_micros("us")).withColumnRenamed("us", "event_time")


def _scanned(rows: DataFrame, key: str, order: list[str], value: Column, total, name: str) -> DataFrame:
    """``rows`` with the running ``total`` (F.sum or F.min) of ``value`` per key, over its pieces.

    Each piece is scanned by itself and combined with the total of all pieces before it.
    """
    inside = Window.partitionBy(key, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(key, "piece").agg(total(value).alias("_all")).select(
        key, "piece", total("_all").over(before).alias("_before")
    )
    own = rows.withColumn(name, total(value).over(inside)).join(pieces, [key, "piece"])
    both = F.least(name, "_before") if total is F.min else F.col(name) + F.coalesce("_before", F.lit(0))
    return own.withColumn(name, both).drop("_before")


def decline_rises(silver_rows: DataFrame, alarm: int = 15, piece_us: int = 10 * MINUTE_US) -> DataFrame:
    """Times in which a merchant's share of declined payments rose above a third and stayed there.

    A level goes up by 2 with each decline and down by 1, to 0 at least, with any other payment. A
    rise is a run of payments with a level above 0; those that reach ``alarm`` are returned.

    The level is the running sum of these steps, less the smallest sum so far if that is below 0. Both
    are scanned in pieces of ``piece_us`` that run in parallel.
    """
    order = ["event_time", "partition", "offset"]
    rows = silver_rows.where(F.col("merchant").isNotNull() & F.col("event_time").isNotNull()).select(
        "merchant", *order, F.floor(F.unix_micros("event_time") / piece_us).alias("piece"),
        F.when(F.col("status") == "DECLINED", 2).otherwise(-1).alias("step"),
    )
    summed = _scanned(rows, "merchant", order, F.col("step"), F.sum, "total")
    lowest = _scanned(summed, "merchant", order, F.col("total"), F.min, "lowest")
    levels = lowest.withColumn("level", F.col("total") - F.least("lowest", F.lit(0)))
    # Payments between two that end at level 0 have the same number of such payments before them.
    runs = _scanned(levels, "merchant", order, F.when(F.col("level") == 0, 1).otherwise(0), F.sum, "run")
    rises = runs.where("level > 0").groupBy("merchant", "run").agg(
        F.min(F.struct(*order)).alias("first"),
        F.min(F.when(F.col("level") >= alarm, F.col("event_time"))).alias("detected_at"),
        F.max("level").alias("peak"),
        F.count("*").alias("payments"),
    )
    return rises.where(F.col("peak") >= alarm).select(
        "merchant", "first.partition", "first.offset", F.col("first.event_time").alias("started_at"), "detected_at", "peak", "payments"
    )
