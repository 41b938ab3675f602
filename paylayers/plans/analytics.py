"""Analytics over the stored topic: rollups, profiles, data-quality reports, graph and model.

Each function takes a session and the folder holding the stored tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.functions.time import HOUR_US, MINUTE_US
from paylayers.operators import profiles, records
from paylayers.operators.graph import connected_components, user_card_edges
from paylayers.operators.hotspots import hotspots
from paylayers.operators.patterns import decline_rises, tried_cards
from paylayers.operators.reputation import spread_declines
from paylayers.operators.risk import decline_risk
from paylayers.operators.rollups import window_rollup
from paylayers.operators.sequences import activity_sessions, fill_minute_series, recoveries, running_totals
from paylayers.operators.sketches import card_sketches, cards_in_ranges
from paylayers.operators.velocity import card_velocity
from paylayers.plans.common import parsed, silver, stage, topic, write_and_read


def silver_txn_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One silver row per transaction id, the first to arrive; empty ids are all kept."""
    return profiles.first_arrival_per_txn(silver(spark, tables_dir))


def event_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, how far event times trail broker arrival."""
    return profiles.event_lag_profile(silver(spark, tables_dir))


def watermark_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: lag quantiles and the share of rows later than candidate watermark delays."""
    return profiles.watermark_delay_profile(silver(spark, tables_dir))


def partition_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per partition per broker-time minute with the offset range covered."""
    return profiles.partition_throughput(topic(spark, tables_dir))


def running_card_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running payment count and amount per card in event-time order."""
    rows = silver(spark, tables_dir).where(F.col("card_id").isNotNull() & F.col("event_time").isNotNull())
    rows = stage(rows.select("partition", "offset", "card_id", "event_time", "amount"), "running_card_totals")
    return running_totals(rows).select(
        "partition", "offset", "card_id", "event_time", "running_count", "running_amount"
    )


def card_minute_series_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card, every minute from its first to last active minute, idle minutes as zero."""
    rollup = window_rollup(silver(spark, tables_dir).where(F.col("card_id").isNotNull()))
    return fill_minute_series(stage(rollup.select("card_id", "window_start", "txn_count", "sum_amount"),
                                    "card_minute_series_filled"))


def user_card_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cards and payments per user."""
    return profiles.user_card_fanout(silver(spark, tables_dir))


def card_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments over three standard deviations from the card's mean in that currency."""
    rows = silver(spark, tables_dir).select("partition", "offset", "card_id", "currency", "amount")
    return profiles.amount_outliers(stage(rows, "card_amount_outliers"))


def geo_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and declines per one-degree grid cell."""
    return profiles.geo_grid_counts(silver(spark, tables_dir))


def approx_distinct_cards_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active cards per event-time minute."""
    return profiles.approx_distinct_cards_per_minute(silver(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 amount per category and currency."""
    return profiles.approx_amount_quantiles(silver(spark, tables_dir))


def card_user_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and cards linked by payments, grouped into connected components."""
    fields = (*records.REQUIRED_FIELDS, "user_id", "card_id")
    payments = records.valid_rows(records.parse_messages(topic(spark, tables_dir), fields=fields))
    return connected_components(user_card_edges(payments))


def decline_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of decline for held-out payments, learned from the others."""
    return decline_risk(silver(spark, tables_dir))


def gold_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-card minute rollup with currency as a further key."""
    return window_rollup(silver(spark, tables_dir), keys=("card_id", "currency"))


def gold_approved_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-card minute rollup over approved payments only."""
    return window_rollup(silver(spark, tables_dir).where(F.col("status") == profiles.APPROVED))


def merchant_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count and amounts per merchant and event-time minute."""
    return window_rollup(silver(spark, tables_dir), keys=("merchant",))


def sliding_window_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card, five-minute windows sliding every minute."""
    return window_rollup(silver(spark, tables_dir), duration="5 minutes", slide="1 minute")


def session_window_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card, activity sessions separated by ten idle minutes."""
    return activity_sessions(silver(spark, tables_dir)).select(
        "card_id", "session_start", "session_end", "txn_count", "sum_amount"
    )


def category_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly payments, approvals and amounts per category."""
    return profiles.category_hourly(silver(spark, tables_dir))


def decline_rate_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of declined payments per merchant."""
    return profiles.decline_rate_by_merchant(silver(spark, tables_dir))


def currency_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payments and totals per currency."""
    return profiles.currency_daily_totals(silver(spark, tables_dir))


def card_minute_bursts(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Card-minutes with at least ``threshold`` payments."""
    rollup = window_rollup(silver(spark, tables_dir).where(F.col("card_id").isNotNull()))
    return rollup.where(F.col("txn_count") >= F.lit(threshold)).select(
        "card_id", "window_start", "txn_count", "sum_amount"
    )


def top_cards_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest cards per hour."""
    return profiles.top_keys_by_bucket(silver(spark, tables_dir))


def card_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: payments, declines, distinct merchants, first and last event time."""
    return profiles.card_activity_summary(silver(spark, tables_dir))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages counted by the reason they failed validation."""
    return profiles.quarantine_reason_counts(parsed(spark, tables_dir))


def amount_type_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose amount is missing, not a number, or NaN."""
    return profiles.amount_type_faults(records.valid_rows(parsed(spark, tables_dir)))


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON keys outside the payload schema, with message counts."""
    msgs = topic(spark, tables_dir).select(F.col("value").cast("string").alias("json_str"))
    return profiles.schema_drift_fields(msgs)


def repeated_txn_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids seen more than once in silver, and whether they are exact re-sends."""
    return profiles.repeated_txn_ids(silver(spark, tables_dir))


def declined_payment_recovery(spark: SparkSession, tables_dir: str, within_minutes: int = 30) -> DataFrame:
    """Each declined payment and the approved one that made up for it, to see which declines cost a sale."""
    rows = silver(spark, tables_dir).select(
        "partition", "offset", "card_id", "merchant", "currency", "amount", "event_time", "status"
    )
    return recoveries(rows, within_minutes * MINUTE_US)


def card_testing_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large payments after a small one and a decline, the trace of a stolen card being tried out."""
    return tried_cards(silver(spark, tables_dir))


def decline_rate_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a merchant's share of declined payments rose and stayed high."""
    rows = silver(spark, tables_dir).select("merchant", "event_time", "partition", "offset", "status")
    return decline_rises(stage(rows, "decline_rate_changepoints"))


def card_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each payment, what its card did in the ten minutes and the hour before it."""
    rows = silver(spark, tables_dir).select(
        "partition", "offset", "card_id", "event_time", "merchant", "currency", "amount", "status"
    )
    return card_velocity(stage(rows, "card_velocity_features"))


def merchant_card_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants and cards scored by their own declines and by those of the cards and merchants they deal with."""
    return spread_declines(silver(spark, tables_dir))


def card_count_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cards in every range of whole hours, from one stored summary per minute."""
    stored = write_and_read(card_sketches(silver(spark, tables_dir)), "card_count_sketches", "card_sketches")
    return cards_in_ranges(stored, HOUR_US).select(
        F.col("first").alias("from_hour"), F.col("last").alias("to_hour"), "cards"
    )


def payment_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and times where payments crowd together, as clusters in space and time."""
    return hotspots(silver(spark, tables_dir))


# DuckDB reference for partition_throughput over the stored topic (minutes as UTC timestamps).
PARTITION_THROUGHPUT_SQL = """
SELECT "partition",
       make_timestamp(epoch_us("timestamp") - ((epoch_us("timestamp") % 60000000) + 60000000) % 60000000)
           AS minute_start,
       count(*) AS messages,
       min("offset") AS first_offset,
       max("offset") AS last_offset
FROM txn_topic
GROUP BY 1, 2
"""
