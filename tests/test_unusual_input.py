"""Inputs at the edge of what the readers accept, all made up for the tests."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from paylayers.functions.eventtime import event_time, parse_iso_instant
from paylayers.functions.payload import encode_value, object_keys, parse_payload
from paylayers.operators.layers import restatement_audit
from paylayers.operators.profiles import geo_grid_counts
from paylayers.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA
from paylayers.sinks.publish import apply_retention, publish_batch
from paylayers.sources.layers import read_layer


def test_only_one_complete_object_is_a_payload(spark):
    valid = {
        '{"txn_id":"a","amount":5}': 5.0,
        '{"txn_id":"a","amount":"5"}': None,
        '{"txn_id":"a","amount":"NaN"}': None,
        '{"txn_id":"a","amount":5,"amount":"x"}': None,
        '{"txn_id":"a","amount":"x","amount":6}': 6.0,
        '{"txn_id":"a","amount":-Infinity}': -math.inf,
    }
    broken = ['{"txn_id":"a"} xx', '{"txn_id":"a"}{"txn_id":"b"}', '{"txn_id":"a"},{"txn_id":"b"}', '{"txn_id":"a"', "[]", "42", "", None]
    texts = spark.createDataFrame([(t,) for t in [*valid, *broken, '{"txn_id":"a","amount":NaN}']], "t string")
    got = {r.t: r.p for r in texts.select("t", parse_payload("t").alias("p")).collect()}
    assert {t: got[t].amount for t in valid} == valid
    assert all(got[t].txn_id == "a" for t in valid)
    assert all(got[t] is None or not any(v is not None for v in got[t]) for t in broken)
    assert math.isnan(got['{"txn_id":"a","amount":NaN}'].amount)


def test_numbers_that_are_no_numbers_round_trip(spark):
    row = {f: None for f in PAYLOAD_FIELDS} | {"txn_id": "a", "amount": math.nan, "lat": math.inf}
    record = spark.createDataFrame([tuple(row.values())], PAYLOAD_SCHEMA)
    back = record.select(parse_payload(encode_value().cast("string")).alias("p")).first().p
    assert math.isnan(back.amount) and back.lat == math.inf and back.txn_id == "a"


def test_a_repeated_key_counts_once(spark):
    text = spark.createDataFrame([('{"x":1,"x":2,"y":3}',)], "t string")
    assert sorted(text.select(object_keys("t")).first()[0]) == ["x", "y"]


def test_times_with_newline_or_small_zone_letter_are_not_read(spark):
    texts = ["2024-03-04T10:00:00Z\n", "2024-03-04 10:00:00.123456z", "2024-03-04T10:00:00z"]
    times = spark.createDataFrame([(t,) for t in texts], "t string")
    assert times.where(parse_iso_instant("t").isNotNull() | event_time("t").isNotNull()).count() == 0


def test_null_mark_survives_csv_as_text(spark):
    folder = tempfile.mkdtemp()
    texts = ["\\N", "\\\\N", "N", "", None]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, t string")
    publish_batch(rows, 0, f"{folder}/layer", "raw", fmt="csv")
    back = read_layer(spark, f"{folder}/layer", rows.schema, fmt="csv")
    assert {r.id: r.t for r in back.collect()} == {str(i): t for i, t in enumerate(texts)}


def test_retention_keeps_whole_batches(spark):
    layer = f"{tempfile.mkdtemp()}/layer"
    own = set()
    for batch in range(3):
        own.update(publish_batch(spark.range(850).repartition(8), batch, layer, "bronze", files=8))
    apply_retention(spark, layer, 2, "bronze", own=own)
    assert spark.read.parquet(layer).count() == 1700


def test_far_away_places_do_not_stop_the_grid(spark):
    places = spark.createDataFrame([(1e12, 2.0, "APPROVED"), (1.5, 2.0, "DECLINED")], "lat double, lon double, status string")
    assert {tuple(r) for r in geo_grid_counts(places).collect()} == {(None, 2, 1, 0), (1, 2, 1, 1)}


def test_published_nan_against_a_number_is_reported(spark):
    gold = "card_id string, window_start timestamp, window_end timestamp, txn_count long, sum_amount double, avg_amount double, max_amount double"
    window = spark.sql("select timestamp'2024-03-04 10:00:00' a, timestamp'2024-03-04 10:01:00' b").first()
    sides = [spark.createDataFrame([("c", *window, 1, v, v, v)], gold) for v in (math.nan, 5.0)]
    assert [r.status for r in restatement_audit(*sides).collect()] == ["changed"]
    assert restatement_audit(sides[0], sides[0]).select(F.count("*")).first()[0] == 0
