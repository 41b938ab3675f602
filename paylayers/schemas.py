"""Fixed schemas of the message envelope, the payment payload and every layer.

Schemas are applied on read and never inferred; every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 payment payload fields, in wire order; amount, lat and lon are numbers.
PAYLOAD_FIELDS = [
    "txn_id",
    "event_ts",
    "user_id",
    "card_id",
    "merchant",
    "category",
    "amount",
    "currency",
    "status",
    "city",
    "country",
    "lat",
    "lon",
]
NUMERIC_FIELDS = {"amount", "lat", "lon"}

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in NUMERIC_FIELDS else T.StringType())
        for name in PAYLOAD_FIELDS
    ]
)

# Row shape of a topic reader: the Kafka source's envelope.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("bad_json", T.StringType()),
        T.StructField("bad_ingest_ts", T.TimestampType()),
    ]
)

# Silver: the payload without event_ts, then broker time, raw text and the parsed instant.
SILVER_SCHEMA = T.StructType(
    [f for f in PAYLOAD_SCHEMA.fields if f.name != "event_ts"]
    + [
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("json_str", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("sum_amount", T.DoubleType()),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("max_amount", T.DoubleType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# The CSV mirror holds the payload as it arrived, event_ts unparsed.
MIRROR_SCHEMA = PAYLOAD_SCHEMA

LAYER_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("is_dir", T.BooleanType()),
    ]
)

LAYER_SCHEMAS = {
    "bronze": BRONZE_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "silver": SILVER_SCHEMA,
    "gold": GOLD_SCHEMA,
    "raw_csv": MIRROR_SCHEMA,
}
