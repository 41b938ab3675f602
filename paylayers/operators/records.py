"""Record-level layers of the medallion job: bronze, parse, validate, quarantine, silver, mirror.

Each function is a pure DataFrame transform that works the same on batch and streaming input.
They take the topic envelope (key, value, topic, partition, offset, timestamp, timestampType)
and keep ``partition`` and ``offset`` next to the published columns where asked, so every
output row can be traced to its message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylayers.config import DEFAULT_FALLBACK_PATTERNS
from paylayers.functions.eventtime import event_time as read_event_time
from paylayers.functions.payload import decode_utf8, parse_payload
from paylayers.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA, SILVER_COLUMNS

REQUIRED_FIELDS = ("txn_id", "event_ts")
ID_COLUMNS = ["partition", "offset"]


def bronze(envelope: DataFrame) -> DataFrame:
    """Every message, unfiltered: key and value as UTF-8 text plus broker metadata."""
    return envelope.select(
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        F.col("timestamp").alias("kafka_ts"),
        "topic",
        "partition",
        "offset",
    )


def once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add computed columns that are evaluated exactly once per row.

    Filters on a plain computed column are pushed below its projection, which copies the
    expression into the filter; for a JSON parse or the event-time reading that repeats the most
    expensive work per row. A one-element ``inline`` generator is a boundary such filters stay
    above, so the expression runs once and its result is shared.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def parse_messages(
    source: DataFrame,
    text_col: str | None = None,
    payload: Column | None = None,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per message: ids, raw text, broker time and the parsed payload fields, all 13 by default.

    ``source`` is an envelope (binary ``value``, ``timestamp``) or, with ``text_col``, a table
    already holding the message text and ``kafka_ts`` (such as bronze). The parsed struct is kept
    as ``data`` so validation can tell a NULL struct from a struct of NULL fields. Jobs that parse
    many small batches can build the column ``payload``, ``parse_payload("json_str")``, once for all.
    Jobs that use few ``fields`` can name them, the required ones included, and the others aren't parsed.
    Further columns of ``source`` that are named in ``keep`` stay beside the message.
    """
    if text_col is None:
        base = source.select(
            *keep,
            "partition",
            "offset",
            decode_utf8("value").alias("json_str"),
            F.col("timestamp").alias("kafka_ts"),
        )
    else:
        base = source.select(*keep, "partition", "offset", F.col(text_col).alias("json_str"), "kafka_ts")
    if payload is None:
        payload = parse_payload("json_str", T.StructType([f for f in PAYLOAD_SCHEMA.fields if f.name in fields]))
    return once(base, payload.alias("data")).select(
        *keep,
        *ID_COLUMNS,
        *[F.col("data")[f].alias(f) for f in PAYLOAD_FIELDS if f in fields],
        "json_str",
        "kafka_ts",
        "data",
    )


def is_valid(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """A parsed message is valid when its struct and every required field are non-NULL."""
    cond = F.col("data").isNotNull()
    for name in required:
        cond = cond & F.col("data")[name].isNotNull()
    return cond


def flag_valid(parsed: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    return parsed.withColumn("is_valid", is_valid(required))


def valid_rows(parsed: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Messages that pass validation; empty strings pass, nothing else is checked."""
    return parsed.where(is_valid(required)).drop("data")


def quarantine(parsed: DataFrame, required: Sequence[str] = REQUIRED_FIELDS, with_ids: bool = True) -> DataFrame:
    """The exact complement of ``valid_rows``: raw text and broker time, no reason code."""
    ids = ID_COLUMNS if with_ids else []
    return parsed.where(~is_valid(required)).select(
        *ids, F.col("json_str").alias("bad_json"), F.col("kafka_ts").alias("bad_ingest_ts")
    )


def with_event_time(valid: DataFrame, fallback_patterns: Sequence[str] = DEFAULT_FALLBACK_PATTERNS) -> DataFrame:
    """Add event_time, read once per row from event_ts."""
    return once(valid, read_event_time("event_ts", fallback_patterns).alias("event_time"))


def silver(
    valid: DataFrame,
    fallback_patterns: Sequence[str] = DEFAULT_FALLBACK_PATTERNS,
    with_ids: bool = True,
) -> DataFrame:
    """Typed layer: payload fields without event_ts, then kafka_ts, json_str, event_time.

    No row is removed: an unreadable event_ts gives a NULL event_time.
    """
    return typed(with_event_time(valid, fallback_patterns), with_ids)


def typed(timed: DataFrame, with_ids: bool = True) -> DataFrame:
    """Silver's columns of valid messages whose event_time has been read already."""
    ids = ID_COLUMNS if with_ids else []
    return timed.select(*ids, *SILVER_COLUMNS)


def route_unparseable_time(timed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Opt-in routing of valid messages whose event_ts cannot be read.

    Takes valid messages with their event_time and returns (rows with a readable time, quarantine
    rows for the others); both keep partition and offset.
    """
    keep = timed.where(F.col("event_time").isNotNull())
    bad = timed.where(F.col("event_time").isNull()).select(
        *ID_COLUMNS, F.col("json_str").alias("bad_json"), F.col("kafka_ts").alias("bad_ingest_ts")
    )
    return keep, bad


def payload_mirror(valid: DataFrame) -> DataFrame:
    """The 13 payload fields of valid messages, event_ts as it arrived."""
    return valid.select(*PAYLOAD_FIELDS)


PREVIEW_COLUMNS = ["event_time", "card_id", "amount", "merchant", "status"]


def preview(silver_rows: DataFrame, with_ids: bool = False) -> DataFrame:
    """The console preview's projection of silver."""
    ids = ID_COLUMNS if with_ids else []
    return silver_rows.select(*ids, *PREVIEW_COLUMNS)


def silver_from_envelope(
    envelope: DataFrame,
    fallback_patterns: Sequence[str] = DEFAULT_FALLBACK_PATTERNS,
    with_ids: bool = True,
) -> DataFrame:
    """Parse, validate and type in one step."""
    return silver(valid_rows(parse_messages(envelope)), fallback_patterns, with_ids=with_ids)
