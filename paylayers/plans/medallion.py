"""Batch medallion layers over a stored topic.

Each function takes a session and the folder holding the stored tables and returns one layer
or one step of the job as a DataFrame. Layers the job publishes are written as Parquet (or CSV
for the mirror) and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.config import DEFAULT_FALLBACK_PATTERNS, LAYER_FORMAT, LAYER_PREFIX, LAYERS, JobConfig
from paylayers.functions.eventtime import event_time, parse_iso_instant
from paylayers.operators import records
from paylayers.operators.rollups import gold_rollup
from paylayers.plans.common import parsed, silver, topic, write_and_read
from paylayers.schemas import GOLD_COLUMNS, PAYLOAD_FIELDS, PAYLOAD_SCHEMA
from paylayers.session import work_dir
from paylayers.sinks.publish import publish_batch, write_batches
from paylayers.sources.layers import read_layer


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with key and value as text and broker metadata, written as the bronze layer."""
    return write_and_read(records.bronze(topic(spark, tables_dir)), "bronze_landing", "bronze")


def json_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 payload fields parsed from each message, beside raw text and broker time."""
    msgs = parsed(spark, tables_dir)
    return msgs.select("offset", "partition", *PAYLOAD_FIELDS, "json_str", "kafka_ts")


def required_field_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message flagged valid when txn_id and event_ts are both present."""
    return records.flag_valid(parsed(spark, tables_dir)).select("partition", "offset", "is_valid")


def quarantine_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that fail validation, with raw text and broker time, written as the quarantine layer."""
    return write_and_read(records.quarantine(parsed(spark, tables_dir)), "quarantine_routing", "quarantine")


def event_time_normalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event_ts of valid messages and its UTC instant read as ISO-8601."""
    valid = records.valid_rows(parsed(spark, tables_dir))
    return valid.select("partition", "offset", "event_ts", parse_iso_instant("event_ts").alias("event_time"))


def event_time_fallback_patterns(
    spark: SparkSession, tables_dir: str, patterns=DEFAULT_FALLBACK_PATTERNS
) -> DataFrame:
    """Event times read as ISO-8601, else with the first configured pattern that fits."""
    valid = records.valid_rows(parsed(spark, tables_dir))
    return valid.select("partition", "offset", "event_ts", event_time("event_ts", patterns).alias("event_time"))


def silver_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages as typed columns with event_time, written as the silver layer."""
    return write_and_read(silver(spark, tables_dir), "silver_typing", "silver")


def payload_csv_mirror(spark: SparkSession, tables_dir: str, batch_seconds: int = 300) -> DataFrame:
    """The payload fields of valid messages as CSV with a header, read back.

    Each ``batch_seconds`` of broker time is one batch and one file; batches are written side by side.
    """
    valid = records.valid_rows(parsed(spark, tables_dir))
    batch = F.floor(F.unix_micros("kafka_ts") / F.lit(batch_seconds * 1_000_000)).alias("batch")
    layer = f"{work_dir(spark, 'payload_csv_mirror')}/raw_csv"
    write_batches(valid.select(*PAYLOAD_FIELDS, batch), layer, "batch")
    return read_layer(spark, layer, PAYLOAD_SCHEMA, fmt="csv").select(*PAYLOAD_FIELDS)


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previewed projection of silver: event time, card, amount, merchant, status."""
    return records.preview(silver(spark, tables_dir), with_ids=True)


def gold_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and event-time minute: count, total, mean and largest amount; the gold layer."""
    gold = gold_rollup(silver(spark, tables_dir))
    return write_and_read(gold, "gold_minute_rollup", "gold")


def unparseable_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose event_ts cannot be read: silver keeps them with a NULL time."""
    valid = records.valid_rows(parsed(spark, tables_dir))
    return records.with_event_time(valid).where(F.col("event_time").isNull()).select(
        "partition", "offset", "event_ts", "txn_id", "card_id"
    )


def run_batch_layers(
    spark: SparkSession,
    envelope: DataFrame,
    output_path: str,
    config: JobConfig | None = None,
    batch_id: int = 0,
) -> dict[str, str]:
    """Write all five layers of one batch of envelope rows; returns layer folders.

    The parsed batch is persisted once and feeds quarantine, silver, the mirror and gold, so the
    JSON and the event time of each message are read once.
    """
    config = config or JobConfig(output_path=output_path)
    folders = {layer: f"{output_path.rstrip('/')}/{layer}" for layer in LAYERS}
    publish_batch(records.bronze(envelope), batch_id, folders["bronze"], LAYER_PREFIX["bronze"],
                  files=config.files_per_batch)
    msgs = records.with_event_time(records.parse_messages(envelope), config.fallback_patterns).persist()
    try:
        valid = records.valid_rows(msgs, config.required_fields)
        quarantined = records.quarantine(msgs, config.required_fields, with_ids=False)
        if config.quarantine_unparseable_time:
            valid, untimed = records.route_unparseable_time(valid)
            quarantined = quarantined.unionByName(untimed.drop("partition", "offset"))
        publish_batch(quarantined, batch_id, folders["quarantine"], LAYER_PREFIX["quarantine"],
                      files=config.files_per_batch)
        silver_rows = records.typed(valid, with_ids=False)
        publish_batch(silver_rows, batch_id, folders["silver"], LAYER_PREFIX["silver"], files=config.files_per_batch)
        publish_batch(records.payload_mirror(valid), batch_id, folders["raw_csv"], LAYER_PREFIX["raw_csv"],
                      fmt=LAYER_FORMAT["raw_csv"], files=config.files_per_batch)
        publish_batch(gold_rollup(silver_rows, config.group_keys).select(*GOLD_COLUMNS), batch_id,
                      folders["gold"], LAYER_PREFIX["gold"], files=config.files_per_batch)
    finally:
        msgs.unpersist()
    return folders


__all__ = [
    "bronze_landing",
    "json_payload_parse",
    "required_field_validation",
    "quarantine_routing",
    "event_time_normalisation",
    "event_time_fallback_patterns",
    "silver_typing",
    "payload_csv_mirror",
    "silver_preview",
    "gold_minute_rollup",
    "unparseable_time_rows",
    "run_batch_layers",
]
