"""What a card did shortly before each payment: features for fraud models that never see the future.

No step looks through the hour before every payment again. A payment changes the card's counts
twice, when it happens and when it gets too old, so the counts are running sums of these changes.
Amounts are only ever added, because taking a huge amount out of a sum again would leave errors.
Both work per card and minute in parallel; one summary row per card and minute joins the minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylayers.functions.time import MINUTE_US

SHORT_MINUTES = 10
LONG_MINUTES = 60
COUNTS = ("txns_10m", "txns_1h", "declined_1h", "merchants_1h")

_EARLIER_TIMES = (Window.unboundedPreceding, -1)


def _minute(us: Column) -> Column:
    return F.floor(us / F.lit(MINUTE_US)).cast("long")


def _change(at: Column, payment: bool = False, **counts: Column | int) -> Column:
    """What changes in a card's counts after the instant ``at``; payments carry their identity."""
    own = {"partition": "int", "offset": "long"}
    return F.struct(
        at.alias("at"),
        *((F.col(c) if payment else F.lit(None)).cast(kind).alias(c) for c, kind in own.items()),
        (at if payment else F.lit(None).cast("long")).alias("seen"),
        *(F.lit(counts.get(name, 0)).cast("long").alias(name) for name in COUNTS),
    )


def _merchant_stays(payments: DataFrame) -> DataFrame:
    """Per card and merchant, the stretches (first, until] during which it counts as recent.

    Payments of one minute always form one stretch. It ends an hour after the last of them, or where
    the merchant's next stretch begins.
    """
    by_minute = payments.where("merchant is not null").groupBy("card_id", "merchant", _minute(F.col("t")).alias("minute"))
    following = F.lead("first").over(Window.partitionBy("card_id", "merchant").orderBy("minute"))
    return by_minute.agg(F.min("t").alias("first"), F.max("t").alias("last")).select(
        "card_id", "first", F.least(F.col("last") + LONG_MINUTES * MINUTE_US, following).alias("until")
    )


def _recent_counts(payments: DataFrame) -> DataFrame:
    """partition, offset, the four counts, and seen, the card's latest earlier payment time."""
    t, declined = F.col("t"), (F.col("status") == "DECLINED").cast("int")
    declined = F.coalesce(declined, F.lit(0))
    of_payments = F.array(
        _change(t, payment=True, txns_10m=1, txns_1h=1, declined_1h=declined),
        _change(t + SHORT_MINUTES * MINUTE_US, txns_10m=-1),
        _change(t + LONG_MINUTES * MINUTE_US, txns_1h=-1, declined_1h=-declined),
    )
    of_merchants = F.array(_change(F.col("first"), merchants_1h=1), _change(F.col("until"), merchants_1h=-1))
    changes = (
        payments.select("card_id", F.inline(of_payments))
        .unionByName(_merchant_stays(payments).select("card_id", F.inline(of_merchants)))
        .withColumn("minute", _minute(F.col("at")))
    )
    totals = changes.groupBy("card_id", "minute").agg(*(F.sum(c).alias(c) for c in COUNTS), F.max("seen").alias("seen"))
    minutes_before = Window.partitionBy("card_id").orderBy("minute").rowsBetween(*_EARLIER_TIMES)
    before = totals.select(
        "card_id", "minute",
        *(F.coalesce(F.sum(c).over(minutes_before), F.lit(0)).alias(f"{c}_before") for c in COUNTS),
        F.max("seen").over(minutes_before).alias("seen_before"),
    )
    within_minute = Window.partitionBy("card_id", "minute").orderBy("at").rangeBetween(*_EARLIER_TIMES)
    return (
        changes.select(
            "card_id", "minute", "partition", "offset",
            *(F.coalesce(F.sum(c).over(within_minute), F.lit(0)).alias(c) for c in COUNTS),
            F.max("seen").over(within_minute).alias("seen"),
        )
        .where("offset is not null")
        .join(before, ["card_id", "minute"])
        .select(
            "partition", "offset",
            *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in COUNTS),
            F.coalesce("seen", "seen_before").alias("seen"),
        )
    )


def _recent_amounts(payments: DataFrame) -> DataFrame:
    """partition, offset and amount_1h, the finite amounts of the hour before in the same currency.

    The hour before a payment is the start of its own minute, 59 whole minutes, and the end of the
    minute an hour ago.
    """
    keys = ["card_id", "currency", "minute"]
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    spent = payments.where("currency is not null").withColumn("amount", finite)
    ends = F.array(
        F.struct(F.col("t").alias("at"), F.lit(True).alias("own"), "amount"),
        F.struct((F.col("t") - LONG_MINUTES * MINUTE_US).alias("at"), F.lit(False).alias("own"),
                 F.lit(None).cast("double").alias("amount")),
    )
    entries = spent.select("partition", "offset", "card_id", "currency", F.inline(ends)).withColumn(
        "minute", _minute(F.col("at"))
    )
    earlier = Window.partitionBy(*keys).orderBy("at").rangeBetween(*_EARLIER_TIMES)
    from_then_on = Window.partitionBy(*keys).orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, 0)
    part = F.when(F.col("own"), F.sum("amount").over(earlier)).otherwise(F.sum("amount").over(from_then_on))

    whole_minutes = Window.partitionBy("card_id", "currency").orderBy("minute").rangeBetween(1 - LONG_MINUTES, -1)
    between = (
        spent.groupBy("card_id", "currency", _minute(F.col("t")).alias("minute"))
        .agg(F.sum("amount").alias("amount"))
        .select(*keys, F.sum("amount").over(whole_minutes).alias("between"))
    )
    return (
        entries.withColumn("part", part)
        .join(between, keys, "left")
        .groupBy("partition", "offset")
        .agg(F.sum("part").alias("ends"), F.max(F.when(F.col("own"), F.col("between"))).alias("between"))
        .select(
            "partition", "offset",
            F.coalesce(F.col("ends") + F.col("between"), "ends", "between").alias("amount_1h"),
        )
    )


def card_velocity(rows: DataFrame) -> DataFrame:
    """One row per payment with a card and a time, and what the card did before it.

    Reads partition, offset (unique together), card_id, event_time, merchant, currency, amount and
    status. Payments at the same instant don't see each other. Payments exactly ten or sixty minutes
    back still count. ``amount_1h`` is NULL without finite amounts in the payment's own currency,
    ``since_last_s`` for a card's first payment. ``rows`` is read several times, so pass a stored table.
    """
    payments = rows.where("card_id is not null and event_time is not null").withColumn("t", F.unix_micros("event_time"))
    place = ["partition", "offset"]
    return (
        payments.select(*place, "card_id", "event_time", "t")
        .join(_recent_counts(payments), place)
        .join(_recent_amounts(payments), place, "left")
        .select(
            *place, "card_id", "event_time", *COUNTS, "amount_1h",
            ((F.col("t") - F.col("seen")) / F.lit(1_000_000.0)).alias("since_last_s"),
        )
    )
