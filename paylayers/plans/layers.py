"""Jobs over landed layers: scans, replay, repair, upsert, file housekeeping, CSV round trip.

Each function takes a session and the folder holding the stored tables and returns a DataFrame.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.operators import layers as ops
from paylayers.operators import records, repair
from paylayers.operators.asof import with_last_window
from paylayers.operators.rollups import gold_rollup
from paylayers.operators.sharing import shared_copy
from paylayers.plans.common import table_path, write_and_read, write_table
from paylayers.schemas import (
    BRONZE_SCHEMA,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    LAYER_FILES_SCHEMA,
    PAYLOAD_SCHEMA,
    QUARANTINE_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
)
from paylayers.session import HadoopFS, work_dir
from paylayers.sinks.publish import publish_batch, retention_plan
from paylayers.sinks.snapshots import read_version, replace_layer, versions, write_version
from paylayers.sources.layers import read_layer


def layer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored silver layer read with its fixed schema, skipping files deleted mid-read."""
    return read_layer(spark, table_path(tables_dir, "silver_landed"), SILVER_SCHEMA)


def gold_from_silver_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-card minute rollup recomputed in full from a stored silver layer."""
    silver_rows = ops.dedupe_landed_silver(read_layer(spark, table_path(tables_dir, "silver_landed"), SILVER_SCHEMA))
    return gold_rollup(silver_rows)


def bronze_offset_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze row per topic offset; copies landed by retried batches collapse."""
    return ops.dedupe_offsets(read_layer(spark, table_path(tables_dir, "bronze_landed"), BRONZE_SCHEMA))


def bronze_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges missing from bronze in each partition."""
    return ops.offset_gaps(read_layer(spark, table_path(tables_dir, "bronze_landed"), BRONZE_SCHEMA))


def replay_bronze(spark: SparkSession, bronze_path: str, output_path: str, start=None, end=None) -> dict[str, str]:
    """Rebuild the quarantine, silver and gold layers from stored bronze for [start, end).

    Bronze is read, de-duplicated and parsed once: one write splits the messages by validity. The
    valid half becomes the silver layer as it is, and the other layers derive from the two halves.
    """
    out = {name: f"{output_path.rstrip('/')}/{name}" for name in ("quarantine", "silver", "gold")}
    halves = f"{output_path.rstrip('/')}/messages"
    msgs = ops.replayed_messages(read_layer(spark, bronze_path, BRONZE_SCHEMA, parallel=True), start, end)
    timed = records.with_event_time(records.flag_valid(msgs))
    columns = [*records.ID_COLUMNS, *SILVER_COLUMNS]
    timed.select(*columns, "is_valid").write.partitionBy("is_valid").parquet(halves)
    written = spark.read.schema(timed.select(*columns, "is_valid").schema).parquet(halves)
    write_table(written.where(~F.col("is_valid")).select(
        *records.ID_COLUMNS, F.col("json_str").alias("bad_json"), F.col("kafka_ts").alias("bad_ingest_ts")
    ), out["quarantine"])
    fs = HadoopFS(spark, halves)
    if fs.exists(f"{halves}/is_valid=true"):
        fs.rename(f"{halves}/is_valid=true", out["silver"])
    else:
        write_table(spark.createDataFrame([], timed.select(*columns).schema), out["silver"])
    silver_layer = spark.read.schema(timed.select(*columns).schema).parquet(out["silver"])
    write_table(gold_rollup(silver_layer).select(*GOLD_COLUMNS), out["gold"])
    return out


def _gold_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze_rows = read_layer(spark, table_path(tables_dir, "bronze_landed"), BRONZE_SCHEMA, parallel=True)
    return ops.replay_layers(bronze_rows)[2]


def bronze_replay(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Gold rebuilt from stored bronze over an optional broker-time range."""
    out = replay_bronze(spark, table_path(tables_dir, "bronze_landed"), work_dir(spark, "bronze_replay"), start, end)
    return spark.read.schema(GOLD_SCHEMA).parquet(out["gold"])


def gold_upsert_replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published gold merged with gold recomputed from bronze; recomputed windows win."""
    recomputed = write_and_read(_gold_from_bronze(spark, tables_dir), "recomputed_gold", "gold", GOLD_SCHEMA)
    published = read_layer(spark, table_path(tables_dir, "gold_landed"), GOLD_SCHEMA)
    merged = ops.upsert_windows(published, recomputed)
    return write_and_read(merged, "gold_upsert_replayed", "gold", GOLD_SCHEMA)


def gold_restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of published gold that a recomputation from stored bronze would change."""
    published = read_layer(spark, table_path(tables_dir, "gold_landed"), GOLD_SCHEMA)
    return ops.restatement_audit(published, _gold_from_bronze(spark, tables_dir))


def _evening_layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bronze, silver and quarantine as landed over the same span."""
    return (
        read_layer(spark, table_path(tables_dir, "bronze_landed"), BRONZE_SCHEMA),
        read_layer(spark, table_path(tables_dir, "silver_evening"), SILVER_SCHEMA),
        read_layer(spark, table_path(tables_dir, "quarantine_evening"), QUARANTINE_SCHEMA),
    )


def bronze_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker-time minute: messages in bronze, silver and quarantine, those lost on the way from
    bronze, and those bronze lacks."""
    return repair.reconcile(*_evening_layers(spark, tables_dir))


def layer_repair_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with the messages it had lost added from bronze and repeated landings removed; the
    quarantine is repaired beside it. Both are complete before the folder is returned from."""
    folder = work_dir(spark, "layer_repair")
    repair.repair_layers(*_evening_layers(spark, tables_dir), folder)
    return read_layer(spark, f"{folder}/silver", SILVER_SCHEMA)


def erase_user_from_layers(spark: SparkSession, tables_dir: str, user_ids: tuple[str, ...] = ("user_1000",)) -> DataFrame:
    """Every row that stays in bronze, silver and quarantine once the given users are erased."""
    folder = work_dir(spark, "erase_user")
    bronze_rows, silver_rows, quarantined = _evening_layers(spark, tables_dir)
    remaining = None
    for layer, rows, text, time in (
        ("bronze", bronze_rows, "value", "kafka_ts"),
        ("silver", silver_rows, "json_str", "kafka_ts"),
        ("quarantine", quarantined, "bad_json", "bad_ingest_ts"),
    ):
        write_table(repair.without_users(rows, text, user_ids), f"{folder}/{layer}")
        kept = read_layer(spark, f"{folder}/{layer}", rows.schema).select(
            F.lit(layer).alias("layer"), F.col(time).alias("kafka_ts"), F.col(text).alias("json_str")
        )
        remaining = kept if remaining is None else remaining.unionByName(kept)
    return remaining


def card_hourly_from_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published per-card minute windows rolled up into hours."""
    return ops.hourly_from_gold(read_layer(spark, table_path(tables_dir, "gold_landed"), GOLD_SCHEMA))


def _layer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LAYER_FILES_SCHEMA).parquet(table_path(tables_dir, "layer_files"))


def layer_retention(spark: SparkSession, tables_dir: str, keep: int = 48) -> DataFrame:
    """For a listing of layer folders: which files the keep-latest retention keeps."""
    return retention_plan(_layer_files(spark, tables_dir), keep)


def publish_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For a listing of layer folders: batches published more than once and the file to keep."""
    return ops.published_batches(_layer_files(spark, tables_dir))


def sink_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment records written as CSV with a header and read back, every text value intact."""
    payments = spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(tables_dir, "payment_records"))
    layer = f"{work_dir(spark, 'sink_csv_roundtrip')}/raw_csv"
    publish_batch(payments, 0, layer, "raw", fmt="csv", files=None)
    return read_layer(spark, layer, PAYLOAD_SCHEMA, fmt="csv")


# DuckDB reference for layer_scan: the landed silver table, all 15 columns, rows as stored.
LAYER_SCAN_SQL = """
SELECT txn_id, user_id, card_id, merchant, category, amount, currency, status, city, country,
       lat, lon, kafka_ts, json_str, event_time
FROM silver_landed
"""

# DuckDB reference for bronze_offset_dedup: one row per (topic, partition, offset).
BRONZE_OFFSET_DEDUP_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, any_value(kafka_ts) AS kafka_ts,
       topic, "partition", "offset"
FROM bronze_landed
GROUP BY topic, "partition", "offset"
"""

# DuckDB reference for bronze_offset_gaps: maximal runs of missing offsets per partition.
BRONZE_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM bronze_landed),
n AS (
    SELECT topic, "partition", "offset",
           lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
    FROM o
)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS missing
FROM n
WHERE next_offset - "offset" > 1
"""

# DuckDB reference for gold_from_silver_layer: landed copies once, minute rollup per card.
GOLD_FROM_SILVER_LAYER_SQL = """
WITH d AS (SELECT DISTINCT ON (kafka_ts, json_str) * FROM silver_landed),
t AS (
    SELECT card_id, amount,
           epoch_us(event_time) - ((epoch_us(event_time) % 60000000) + 60000000) % 60000000 AS start_us
    FROM d
    WHERE event_time IS NOT NULL
)
SELECT card_id,
       make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 60000000) AS window_end,
       count(*) AS txn_count,
       sum(amount) AS sum_amount,
       avg(amount) AS avg_amount,
       max(amount) AS max_amount
FROM t
GROUP BY card_id, start_us
"""

# DuckDB reference for sink_csv_roundtrip: the payment records exactly as stored.
SINK_CSV_ROUNDTRIP_SQL = """
SELECT txn_id, event_ts, user_id, card_id, merchant, category, amount, currency, status, city,
       country, lat, lon
FROM payment_records
"""

# DuckDB reference for publish_once: files per (folder, batch id) and the one to keep.
PUBLISH_ONCE_SQL = r"""
WITH f AS (
    SELECT path, modified_at,
           regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           regexp_extract(path, '([^/]*)$', 1) AS name
    FROM layer_files
    WHERE NOT is_dir
),
n AS (
    SELECT folder, path, modified_at,
           CAST(regexp_extract(name, '^(.+)_(\d{8})_(\d{6})_(\d+)\.([A-Za-z0-9]+)$', 4) AS BIGINT) AS batch_id
    FROM f
    WHERE regexp_matches(name, '^(.+)_(\d{8})_(\d{6})_(\d+)\.([A-Za-z0-9]+)$')
)
SELECT folder, batch_id, count(*) AS files,
       first(path ORDER BY modified_at DESC, path DESC) AS kept_path
FROM n
GROUP BY folder, batch_id
"""


def layer_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What readers see of a silver layer that was published, replaced without its repeats, and whose
    next replacement stopped before it was complete: every version's rows, and which is current."""
    layer = f"{work_dir(spark, 'layer_snapshots')}/silver"
    replace_layer(read_layer(spark, table_path(tables_dir, "silver_evening"), SILVER_SCHEMA), layer)
    replace_layer(ops.dedupe_landed_silver(read_version(spark, layer, SILVER_SCHEMA)), layer)
    # Its files are never named, so no reader sees them.
    write_version(read_layer(spark, table_path(tables_dir, "silver_landed"), SILVER_SCHEMA), layer)
    seen = [
        read_version(spark, layer, SILVER_SCHEMA, n).select(
            F.lit(n).cast("long").alias("version"), F.lit(n == max(versions(spark, layer))).alias("is_current"), *SILVER_COLUMNS
        )
        for n in versions(spark, layer)
    ]
    return reduce(DataFrame.union, seen)


def payment_with_last_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment beside its card's newest published gold window that had ended when it arrived."""
    payments = ops.dedupe_landed_silver(read_layer(spark, table_path(tables_dir, "silver_evening"), SILVER_SCHEMA))
    gold = read_layer(spark, table_path(tables_dir, "gold_landed"), GOLD_SCHEMA)
    return with_last_window(payments.select("kafka_ts", "json_str", "card_id", "amount"), gold)


def silver_shared_copy(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """A copy of silver, stored as a layer of its own, in which users and cards are tokens.

    Copies made with one secret can be joined. Without one, this copy gets a random secret that
    nobody keeps.
    """
    rows = read_layer(spark, table_path(tables_dir, "silver_landed"), SILVER_SCHEMA)
    return write_and_read(shared_copy(rows, secret or secrets.token_bytes(32)), "silver_shared_copy", "shared")
