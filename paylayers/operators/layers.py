"""Operators over stored layers: de-duplication, offset gaps, replay, upsert, file plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylayers.functions.payload import content_digest
from paylayers.functions.time import HOUR_US, floor_time, utc_instant
from paylayers.operators import records
from paylayers.operators.rollups import gold_rollup
from paylayers.schemas import GOLD_COLUMNS
from paylayers.sinks.publish import PUBLISHED_NAME

MESSAGE_ID = ["topic", "partition", "offset"]


def dedupe_offsets(bronze_rows: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies landed by retried batches collapse.

    A hash aggregate with a map-side partial step, so copies meet only once per key.
    """
    return bronze_rows.dropDuplicates(MESSAGE_ID)


def offset_gaps(bronze_rows: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Maximal runs of offsets missing between each partition's smallest and largest offset.

    A topic has few partitions, so ordering a whole partition's offsets in one task does not
    scale. Offsets are bucketed into ranges of ``chunk``: gaps inside a bucket come from a window
    over (topic, partition, bucket), and gaps that cross buckets from a summary with one row per
    non-empty bucket.
    """
    offs = bronze_rows.select(*MESSAGE_ID).distinct().withColumn("bucket", F.floor(F.col("offset") / F.lit(chunk)))
    inside = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    within = offs.select(
        "topic", "partition", "offset", F.lead("offset").over(inside).alias("next_offset")
    )
    summary = offs.groupBy("topic", "partition", "bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    across = Window.partitionBy("topic", "partition").orderBy("bucket")
    between = summary.select(
        "topic", "partition", F.col("hi").alias("offset"), F.lead("lo").over(across).alias("next_offset")
    )
    pairs = within.unionByName(between).where(F.col("next_offset") - F.col("offset") > F.lit(1))
    return pairs.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def dedupe_landed_silver(silver_rows: DataFrame) -> DataFrame:
    """Silver rows landed twice (equal kafka_ts and json_str) count once.

    The message text is keyed by its SHA-256 digest, so when only a few columns are used after
    de-duplication the shuffle carries the digest rather than the text.
    """
    keyed = silver_rows.withColumn("_digest", content_digest("json_str"))
    return keyed.dropDuplicates(["kafka_ts", "_digest"]).drop("_digest")


def replayed_messages(bronze_rows: DataFrame, start=None, end=None) -> DataFrame:
    """Stored bronze parsed again over an optional kafka_ts range [start, end) (ISO text, zone-less
    meaning UTC, or datetimes). Each landed message counts once; a NULL value is a NULL message.

    The range filter sits on kafka_ts so it reaches the Parquet scan as a pushed filter.
    """
    rows = bronze_rows
    if start is not None:
        rows = rows.where(F.col("kafka_ts") >= utc_instant(start))
    if end is not None:
        rows = rows.where(F.col("kafka_ts") < utc_instant(end))
    return records.parse_messages(dedupe_offsets(rows), text_col="value")


def replay_layers(bronze_rows: DataFrame, start=None, end=None, required=records.REQUIRED_FIELDS):
    """Rebuild (quarantine, silver, gold) from stored bronze over an optional kafka_ts range."""
    msgs = replayed_messages(bronze_rows, start, end)
    quarantine = records.quarantine(msgs, required)
    silver_rows = records.silver(records.valid_rows(msgs, required))
    gold = gold_rollup(silver_rows).select(*GOLD_COLUMNS)
    return quarantine, silver_rows, gold


def best_published_window(gold_rows: DataFrame) -> DataFrame:
    """One published row per (card_id, window_start): largest txn_count, then largest
    sum_amount (NULL lowest). Exact copies are one row. A NULL card is its own key."""
    pick = F.max(F.struct("txn_count", "sum_amount", "window_end", "avg_amount", "max_amount")).alias("b")
    return gold_rows.groupBy("card_id", "window_start").agg(pick).select(
        "card_id", "window_start", "b.window_end", "b.txn_count", "b.sum_amount", "b.avg_amount", "b.max_amount"
    )


def upsert_windows(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Recomputed windows replace published ones with the same key; other published keys stay,
    one row each. Keys match null-safely on card_id."""
    keys = recomputed.select(F.col("card_id").alias("_c"), F.col("window_start").alias("_w")).distinct()
    best = best_published_window(published)
    cond = best["card_id"].eqNullSafe(keys["_c"]) & (best["window_start"] == keys["_w"])
    kept = best.join(keys, cond, "left_anti")
    return recomputed.select(*GOLD_COLUMNS).unionByName(kept.select(*GOLD_COLUMNS))


def hourly_from_gold(gold_rows: DataFrame) -> DataFrame:
    """Roll minute windows up into UTC hours per card, one published row per window."""
    best = best_published_window(gold_rows)
    return best.groupBy("card_id", floor_time("window_start", HOUR_US).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("sum_amount").alias("sum_amount"),
        F.max("max_amount").alias("max_amount"),
    )


def published_batches(listing: DataFrame) -> DataFrame:
    """Per folder and batch id of published files: how many files carry it and the one to keep
    (latest modified_at, ties by the larger path)."""
    files = listing.where(~F.col("is_dir")).withColumn("name", F.regexp_extract("path", r"([^/]*)$", 1))
    named = files.where(F.col("name").rlike(PUBLISHED_NAME)).select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("name", PUBLISHED_NAME, 4).cast("long").alias("batch_id"),
        "path",
        "modified_at",
    )
    return named.groupBy("folder", "batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.max(F.struct("modified_at", "path"))["path"].alias("kept_path"),
    )


def restatement_audit(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Windows where published gold and gold recomputed from bronze disagree.

    Published copies of a window collapse to one row as in ``best_published_window``. A window is
    'changed' when counts or amounts differ (NaN equals NaN, NULL equals NULL), 'only_published'
    or 'only_recomputed' when one side lacks it. Matching windows are not reported.
    """
    pub = best_published_window(published).select(
        F.col("card_id").alias("p_card"), F.col("window_start").alias("p_start"),
        F.col("txn_count").alias("published_count"), F.col("sum_amount").alias("published_sum"),
        F.col("max_amount").alias("published_max"),
    )
    rec = recomputed.select(
        "card_id", "window_start", F.col("txn_count").alias("recomputed_count"),
        F.col("sum_amount").alias("recomputed_sum"), F.col("max_amount").alias("recomputed_max"),
    )
    cond = rec["card_id"].eqNullSafe(pub["p_card"]) & (rec["window_start"] == pub["p_start"])
    joined = rec.join(pub, cond, "full_outer")

    def same(a: str, b: str):
        x, y = F.col(a), F.col(b)
        close = F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y), F.lit(1.0))
        # NaN counts as larger than any number here, so the comparison also keeps it out.
        finite = F.greatest(F.abs(x), F.abs(y)) < float("inf")
        return x.eqNullSafe(y) | F.coalesce(finite & close, F.lit(False))

    status = (
        F.when(F.col("p_start").isNull(), F.lit("only_recomputed"))
        .when(F.col("window_start").isNull(), F.lit("only_published"))
        .when(F.col("recomputed_count") != F.col("published_count"), F.lit("changed"))
        .when(~same("recomputed_sum", "published_sum") | ~same("recomputed_max", "published_max"), F.lit("changed"))
    )
    return joined.select(
        F.when(F.col("p_start").isNull(), F.col("card_id")).otherwise(F.col("p_card")).alias("card_id"),
        F.coalesce("window_start", "p_start").alias("window_start"),
        "published_count", "recomputed_count", "published_sum", "recomputed_sum",
        status.alias("status"),
    ).where(F.col("status").isNotNull())
