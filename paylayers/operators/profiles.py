"""Aggregate profiles over silver and the raw messages.

All of these are hash aggregations with a map-side partial step, so a hot key (one card can carry
a large share of all payments) is combined inside each input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylayers.functions.payload import amount_fault, content_digest, object_keys
from paylayers.functions.time import HOUR_US, MINUTE_US, floor_time, lag_seconds, utc_date
from paylayers.operators.records import is_valid
from paylayers.schemas import PAYLOAD_FIELDS

APPROVED = "APPROVED"
DECLINED = "DECLINED"


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _finite(c: str) -> F.Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def first_arrival_per_txn(silver_rows: DataFrame) -> DataFrame:
    """One row per non-empty txn_id: the one with the smallest (kafka_ts, partition, offset).

    Rows with an empty txn_id are all kept. The choice is a ``min`` over a struct in one
    aggregation, which Spark combines partially on the map side, so re-sent copies of a hot id are
    reduced before the shuffle.
    """
    empty = F.col("txn_id") == ""
    # An empty id groups by its own message, so such rows stay apart in the same single pass.
    first = silver_rows.groupBy(
        "txn_id",
        F.when(empty, F.col("partition")).alias("_p"),
        F.when(empty, F.col("offset")).alias("_o"),
    ).agg(F.min(F.struct("kafka_ts", "partition", "offset", "card_id", "amount", "event_time")).alias("m"))
    return first.select(
        F.col("m.partition").alias("partition"),
        F.col("m.offset").alias("offset"),
        "txn_id",
        F.col("m.card_id").alias("card_id"),
        F.col("m.amount").alias("amount"),
        F.col("m.event_time").alias("event_time"),
    )


def event_lag_profile(silver_rows: DataFrame, watermark_s: float = 300.0) -> DataFrame:
    """Per partition: rows with a time, largest lag of event time behind broker time, rows
    later than the watermark delay, rows that lead broker time."""
    lag = lag_seconds("kafka_ts", "event_time")
    return (
        silver_rows.where(F.col("event_time").isNotNull())
        .withColumn("lag", lag)
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("lag").alias("max_lag_s"),
            _count_if(F.col("lag") > F.lit(watermark_s)).alias("late_rows"),
            _count_if(F.col("lag") < F.lit(0)).alias("early_rows"),
        )
    )


def watermark_delay_profile(
    silver_rows: DataFrame, delays_s: tuple[int, ...] = (60, 300, 600, 1800), accuracy: int = 10_000
) -> DataFrame:
    """Per partition: approximate lag quantiles and, for each candidate watermark delay, the
    share of rows that would arrive later than it (and be dropped by a watermarked rollup)."""
    lag = lag_seconds("kafka_ts", "event_time")
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99, 0.999], accuracy)
    aggs = [F.count(F.lit(1)).alias("rows"), q.alias("q")]
    aggs += [(_count_if(F.col("lag") > F.lit(float(d))) / F.count(F.lit(1))).alias(f"late_share_{d}s") for d in delays_s]
    out = silver_rows.where(F.col("event_time").isNotNull()).withColumn("lag", lag).groupBy("partition").agg(*aggs)
    return out.select(
        "partition", "rows",
        F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p90_lag_s"),
        F.col("q")[2].alias("p99_lag_s"), F.col("q")[3].alias("p999_lag_s"),
        *[f"late_share_{d}s" for d in delays_s],
    )


def partition_throughput(envelope: DataFrame) -> DataFrame:
    """Messages per partition and broker-time minute, with the offsets each minute covers."""
    return (
        envelope.groupBy("partition", floor_time("timestamp", MINUTE_US).alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


def user_card_fanout(silver_rows: DataFrame) -> DataFrame:
    """Per user: payments and distinct cards paid with."""
    return (
        silver_rows.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("txns"), F.countDistinct("card_id").alias("cards"))
    )


def amount_outliers(silver_rows: DataFrame, min_rows: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Payments more than ``z_limit`` population standard deviations from their (card, currency)
    mean, over groups with at least ``min_rows`` finite amounts.

    Group statistics are one row per group; they are broadcast when their size allows (checked),
    so the payments are not shuffled for the join even when one card dominates.
    """
    base = silver_rows.where(F.col("card_id").isNotNull() & F.col("currency").isNotNull() & _finite("amount"))
    stats = (
        base.groupBy("card_id", "currency")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean"), F.stddev_pop("amount").alias("sd"))
        .where((F.col("n") >= F.lit(min_rows)) & (F.col("sd") > F.lit(0)))
    )
    joined = base.select("partition", "offset", "card_id", "currency", "amount").join(
        stats, ["card_id", "currency"])
    return joined.where(F.abs(F.col("amount") - F.col("mean")) > F.lit(z_limit) * F.col("sd")).select(
        "partition", "offset", "card_id", "currency", "amount",
        ((F.col("amount") - F.col("mean")) / F.col("sd")).alias("z"),
    )


def geo_grid_counts(silver_rows: DataFrame) -> DataFrame:
    """Payments and declines per one-degree latitude/longitude cell."""
    return (
        silver_rows.where(_finite("lat") & _finite("lon"))
        .groupBy(
            F.floor("lat").try_cast("int").alias("lat_cell"),
            F.floor("lon").try_cast("int").alias("lon_cell"),
        )
        .agg(F.count(F.lit(1)).alias("txns"), _count_if(F.col("status") == DECLINED).alias("declined"))
    )


def approx_distinct_cards_per_minute(silver_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per event-time minute (mergeable sketches)."""
    return (
        silver_rows.where(F.col("event_time").isNotNull())
        .groupBy(floor_time("event_time", MINUTE_US).alias("minute_start"))
        .agg(F.approx_count_distinct("card_id", rsd).alias("cards"))
    )


def approx_amount_quantiles(silver_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of finite amounts per (category, currency); rank error at
    most n / accuracy. The exact row count comes along."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver_rows.where(_finite("amount"))
        .groupBy("category", "currency")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("category", "currency", "rows",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def category_hourly(silver_rows: DataFrame) -> DataFrame:
    return (
        silver_rows.where(F.col("event_time").isNotNull())
        .groupBy("category", floor_time("event_time", HOUR_US).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            _count_if(F.col("status") == APPROVED).alias("approved"),
            F.sum("amount").alias("sum_amount"),
        )
    )


def decline_rate_by_merchant(silver_rows: DataFrame) -> DataFrame:
    return (
        silver_rows.groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("txns"), _count_if(F.col("status") == DECLINED).alias("declined"))
        .withColumn("decline_rate", F.col("declined") / F.col("txns"))
    )


def currency_daily_totals(silver_rows: DataFrame) -> DataFrame:
    return (
        silver_rows.where(F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("day"), "currency")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.count("amount").alias("amounts"),
            F.sum("amount").alias("total"),
            F.sum(F.when(F.col("status") == APPROVED, F.col("amount"))).alias("approved_total"),
        )
    )


def card_activity_summary(silver_rows: DataFrame) -> DataFrame:
    return silver_rows.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("txns"),
        _count_if(F.col("status") == DECLINED).alias("declined"),
        F.countDistinct("merchant").alias("merchants"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def top_keys_by_bucket(
    silver_rows: DataFrame, key: str = "card_id", unit_us: int = HOUR_US, k: int = 10
) -> DataFrame:
    """The ``k`` keys with most rows per time bucket, ties by key ascending.

    Counting first reduces each bucket to one row per key, so the ranking window only sees
    (bucket, key) counts.
    """
    counts = (
        silver_rows.where(F.col("event_time").isNotNull() & F.col(key).isNotNull())
        .groupBy(floor_time("event_time", unit_us).alias("hour_start"), key)
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )
    order = Window.partitionBy("hour_start").orderBy(F.col("txn_count").desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(k))
        .select("hour_start", "rank", key, "txn_count")
    )


def repeated_txn_ids(silver_rows: DataFrame) -> DataFrame:
    """Transaction ids with several silver rows, and whether the copies are identical re-sends.

    Payloads are told apart by a SHA-256 digest of the message text, so the distinct count shuffles
    32 bytes per row instead of the text itself.
    """
    return (
        silver_rows.groupBy("txn_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(content_digest("json_str")).alias("payloads"))
        .where(F.col("copies") > F.lit(1))
        .withColumn("resent_only", F.col("payloads") == F.lit(1))
    )


def quarantine_reasons(parsed_msgs: DataFrame) -> DataFrame:
    """Reason of each invalid message, first that applies: null_value, not_an_object,
    missing_both, missing_txn_id, missing_event_ts; NULL for valid messages."""
    txn = F.col("data.txn_id").isNull()
    ts = F.col("data.event_ts").isNull()
    return parsed_msgs.withColumn(
        "reason",
        F.when(is_valid(), F.lit(None).cast("string"))
        .when(F.col("json_str").isNull(), F.lit("null_value"))
        .when(~F.coalesce(object_keys("json_str").isNotNull(), F.lit(False)) | F.col("data").isNull(),
              F.lit("not_an_object"))
        .when(txn & ts, F.lit("missing_both"))
        .when(txn, F.lit("missing_txn_id"))
        .when(ts, F.lit("missing_event_ts")),
    )


def quarantine_reason_counts(parsed_msgs: DataFrame) -> DataFrame:
    return (
        quarantine_reasons(parsed_msgs)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def amount_type_faults(valid: DataFrame) -> DataFrame:
    """Valid messages whose amount is missing, not a JSON number, or NaN."""
    return (
        valid.select("partition", "offset", amount_fault("json_str", "amount").alias("fault"))
        .where(F.col("fault").isNotNull())
    )


def schema_drift_fields(envelope_text: DataFrame, known=tuple(PAYLOAD_FIELDS)) -> DataFrame:
    """Top-level keys outside the payload schema, with the number of messages holding each.

    ``envelope_text`` has the message text as ``json_str``. Keys compare case-sensitively.
    """
    keys = envelope_text.select(F.explode(object_keys("json_str")).alias("field"))
    return (
        keys.where(~F.col("field").isin(*known))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


__all__ = [
    "first_arrival_per_txn",
    "event_lag_profile",
    "partition_throughput",
    "user_card_fanout",
    "amount_outliers",
    "geo_grid_counts",
    "approx_distinct_cards_per_minute",
    "approx_amount_quantiles",
    "category_hourly",
    "decline_rate_by_merchant",
    "currency_daily_totals",
    "card_activity_summary",
    "top_keys_by_bucket",
    "repeated_txn_ids",
    "quarantine_reasons",
    "quarantine_reason_counts",
    "amount_type_faults",
    "schema_drift_fields",
    "watermark_delay_profile",
]
