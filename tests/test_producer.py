"""Encoding, offline topic publishing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from paylayers.functions.payload import parse_payload
from paylayers.plans import producer
from paylayers.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA
from paylayers.sinks.topic import append_to_offline_topic, encode_records


def test_encoding_round_trips_every_field(spark, odd):
    records = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{odd}/payment_records.parquet")
    encoded = producer.encode_payment_records(spark, odd)
    decoded = encoded.select(parse_payload(F.col("value").cast("string")).alias("d")).select("d.*")
    assert_same(spark_rows(decoded, digits=12), spark_rows(records, digits=12))
    keys = encoded.select(F.col("key").cast("string").alias("k")).collect()
    cards = records.select("card_id").collect()
    assert sorted(map(str, (r.k for r in keys))) == sorted(map(str, (r.card_id for r in cards)))


def test_offline_topic_keeps_cards_on_one_partition(spark, small):
    topic = producer.publish_to_topic(spark, small)
    records = spark.read.parquet(f"{small}/payment_records.parquet")
    assert topic.count() == records.count()
    assert topic.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    assert topic.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert topic.where("partition < 0 or partition > 2").count() == 0


def test_offsets_continue_after_existing_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='paylayers-topic-')}/transactions"
    # Made-up payment records.
    rows = spark.createDataFrame([("card_1", "1"), ("card_2", "2")], "card_id string, txn_id string")
    msgs = encode_records(rows.select("txn_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in PAYLOAD_SCHEMA
                                                   if f.name not in ("txn_id", "card_id")], "card_id"))
    append_to_offline_topic(msgs, path)
    first = {(r.partition, r.offset) for r in spark.read.parquet(path).collect()}
    append_to_offline_topic(msgs, path)
    second = spark.read.parquet(path)
    assert second.count() == 4 and second.select("partition", "offset").distinct().count() == 4
    later = {(r.partition, r.offset) for r in second.collect()} - first
    assert all(o > max(x for p2, x in first if p2 == p) for p, o in later)
