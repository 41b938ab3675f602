"""JSON parsing, fault classification and event-time reading on hand-made edge cases.

All messages below are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from paylayers.functions.eventtime import event_time, parse_iso_instant, parse_with_pattern
from paylayers.functions.payload import amount_fault, is_json_object, parse_payload
from paylayers.operators import profiles, records
from paylayers.schemas import ENVELOPE_SCHEMA


def _envelope(spark, values):
    rows = [
        (None, None if v is None else v.encode("utf-8"), "transactions", 0, i, datetime(2024, 3, 4, tzinfo=timezone.utc), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_parse_edge_cases(spark):
    cases = {
        '{"txn_id":"a","event_ts":"x","amount":7}': ("a", "x", 7.0),
        '{"txn_id":"a","event_ts":"x","amount":"1.5"}': ("a", "x", None),
        '{"txn_id":"a","event_ts":"x","amount":NaN}': ("a", "x", "nan"),
        '{"txn_id":1,"event_ts":{"k":1}}': ("1", '{"k":1}', None),
        '{"txn_id":"a","txn_id":"b","event_ts":"x"}': ("b", "x", None),
        '{"txn_id":"","event_ts":""}': ("", "", None),
        '{"Event_TS":"x","txn_id":"a"}': ("a", None, None),
        "{}": (None, None, None),
        '{"txn_id":"a","event_ts":"b"': (None, None, None),
        '[{"txn_id":"a","event_ts":"b"}]': (None, None, None),
        "[]": (None, None, None),
        "null": (None, None, None),
        "42": (None, None, None),
        "plain text": (None, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_payload("s").alias("d"))
    for row in df.collect():
        txn, ts, amount = cases[row.s]
        assert row.d.txn_id == txn and row.d.event_ts == ts, row.s
        if amount == "nan":
            assert math.isnan(row.d.amount)
        else:
            assert row.d.amount == amount, row.s


@pytest.mark.parametrize("text", [
    '{"txn_id":"a","event_ts":"b"}] xx', '{"txn_id":"a","event_ts":"b"}],[{"txn_id":"c"}', '{"txn_id":"a","event_ts":"b"}]',
    '{"txn_id":"a","event_ts":"b"},{"txn_id":"c"}', '{"txn_id":"a","event_ts":"b"} xx', '{"txn_id":"a","event_ts":"b"},',
    '{"txn_id":"a","event_ts":"b"}{}', '{"txn_id":"a","event_ts":"b"', '{"txn_id":"a","event_ts":"b"}}',
])
def test_more_or_less_than_one_object_is_no_payload(spark, text):
    df = spark.createDataFrame([(text,)], "s string").select(parse_payload("s").alias("d"), is_json_object("s").alias("one"))
    row = df.first()
    assert set(row.d) == {None} and not row.one


def test_blank_and_null_give_null_struct(spark):
    df = spark.createDataFrame([("",), ("   ",), (None,)], "s string").select(parse_payload("s").alias("d"))
    assert all(r.d is None for r in df.collect())


def test_text_kept_exactly(spark):
    text = '{"txn_id":"  a ","event_ts":"x","city":"Łódź 東京","status":" APPROVED"}'
    d = spark.createDataFrame([(text,)], "s string").select(parse_payload("s").alias("d")).first().d
    assert d.txn_id == "  a " and d.city == "Łódź 東京" and d.status == " APPROVED"


def test_validation_and_quarantine_are_complements(spark):
    values = ['{"txn_id":"a","event_ts":"x"}', '{"txn_id":"a"}', '{"event_ts":"x"}', "{}", None, "[]", "oops",
              '{"txn_id":"","event_ts":"not-a-time"}']
    msgs = records.parse_messages(_envelope(spark, values))
    valid = {r.offset for r in records.valid_rows(msgs).collect()}
    quarantined = {r.offset for r in records.quarantine(msgs).collect()}
    assert valid == {0, 7}
    assert quarantined == set(range(len(values))) - valid


def test_quarantine_reasons(spark):
    values = [None, "[]", '{"txn_id":"a","event_ts":"b"', "{}", '{"event_ts":"x"}', '{"txn_id":"a"}',
              '{"txn_id":"a","event_ts":"b"}', '{"Txn_Id":"a","event_ts":"b"}', '{"event_ts":"b","amount":NaN}',
              '{"txn_id":"a","event_ts":"b","amount":NaN}']
    msgs = records.parse_messages(_envelope(spark, values))
    got = {r.offset: r.reason for r in profiles.quarantine_reasons(msgs).collect()}
    assert got == {0: "null_value", 1: "not_an_object", 2: "not_an_object", 3: "missing_both",
                   4: "missing_txn_id", 5: "missing_event_ts", 6: None, 7: "missing_txn_id",
                   8: "missing_txn_id", 9: None}


def test_amount_faults(spark):
    values = ['{"amount":1.5}', '{"x":1}', '{"amount":null}', '{"amount":"1.5"}', '{"amount":NaN}',
              '{"amount":"x","amount":2}', '{"amount":true}', '{"amount":{"v":1}}']
    df = spark.createDataFrame([(v,) for v in values], "s string").withColumn("d", parse_payload("s"))
    got = [r.f for r in df.select(amount_fault("s", F.col("d.amount")).alias("f")).collect()]
    assert got == [None, "missing", "missing", "not_a_number", "nan", None, "not_a_number", "not_a_number"]


def test_is_json_object(spark):
    values = ['{"a":1}', "{}", "[1]", "42", '{"a":', "", None, '{"a":NaN}']
    got = [r.o for r in spark.createDataFrame([(v,) for v in values], "s string")
           .select(is_json_object("s").alias("o")).collect()]
    assert got == [True, True, False, False, False, False, False, True]


UTC = timezone.utc


def test_iso_instants(spark):
    expected = {
        "2024-03-01T10:00:00.123456+00:00": datetime(2024, 3, 1, 10, 0, 0, 123456, UTC),
        "2024-03-01T15:30:00.123456+05:30": datetime(2024, 3, 1, 10, 0, 0, 123456, UTC),
        "2024-03-01T15:30:00.123456+0530": datetime(2024, 3, 1, 10, 0, 0, 123456, UTC),
        "2024-03-01T02:00:00.123456-08:00": datetime(2024, 3, 1, 10, 0, 0, 123456, UTC),
        "2024-03-01 10:00:00.123456": datetime(2024, 3, 1, 10, 0, 0, 123456, UTC),
        "2024-03-01T10:00:00.123456789Z": datetime(2024, 3, 1, 10, 0, 0, 123456, UTC),
        "2024-03-01T10:00:00.123Z": datetime(2024, 3, 1, 10, 0, 0, 123000, UTC),
        "2024-03-01T10:00:00+00:00": datetime(2024, 3, 1, 10, 0, 0, 0, UTC),
        "2024-03-01": datetime(2024, 3, 1, 0, 0, 0, 0, UTC),
        "2024-02-30T10:00:00Z": None,
        "2024-03-01T25:00:00Z": None,
        "01/03/2024 10:00": None,
        "1709287200": None,
        "not-a-time": None,
        "now": None,
        "": None,
        "2024": None,
        "10:00:00": None,
        "2024-03-01T10:00": None,
        "2024-03-01T10:00:00+05": None,
    }
    df = spark.createDataFrame([(k,) for k in expected], "s string").select(
        "s", F.unix_micros(parse_iso_instant("s")).alias("us")
    )
    for row in df.collect():
        want = expected[row.s]
        assert row.us == (None if want is None else int(want.timestamp() * 1_000_000)), row.s


def test_iso_reading_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        us = spark.createDataFrame([("2024-03-01 10:00:00",)], "s string").select(
            F.unix_micros(parse_iso_instant("s")).alias("us")).first().us
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert us == int(datetime(2024, 3, 1, 10, tzinfo=UTC).timestamp() * 1_000_000)


def test_fallback_patterns(spark):
    df = spark.createDataFrame([("01/03/2024 10:00",), ("2024-03-01T10:00:00Z",), ("junk",)], "s string")
    got = [r.us for r in df.select(F.unix_micros(event_time("s", ["dd/MM/yyyy HH:mm"])).alias("us")).collect()]
    ten = int(datetime(2024, 3, 1, 10, tzinfo=UTC).timestamp() * 1_000_000)
    assert got == [ten, ten, None]


def test_default_fallbacks_equal_iso_reading(spark, medium):
    from paylayers.plans.medallion import event_time_fallback_patterns, event_time_normalisation

    a = event_time_normalisation(spark, medium)
    b = event_time_fallback_patterns(spark, medium)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_zone_less_pattern_reads_utc(spark):
    us = spark.createDataFrame([("2024-03-01 10:00:00.000000",)], "s string").select(
        F.unix_micros(parse_with_pattern("s", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("us")).first().us
    assert us == int(datetime(2024, 3, 1, 10, tzinfo=UTC).timestamp() * 1_000_000)


def test_fields_parsed_alone_equal_those_of_the_whole_payload(spark):
    # Made-up messages, most of them broken on purpose.
    values = [
        '{"txn_id": "a", "event_ts": "x", "card_id": "c", "amount": 1.5, "lat": "north", "lon": 2}',
        '{"txn_id": "a", "event_ts": "x", "card_id": {"n": 1}, "amount": "1.5", "lat": {}, "city": 5}',
        '{"txn_id": "a", "event_ts": "é", "amount": 1, "amount": "2", "lat": 1, "lat": "x"}',
        '{"txn_id": "a", "event_ts": "x", "amount": NaN, "lat": Infinity}', '{"txn_id": "a", "event_ts": "x"} {}',
        '{"txn_id": "a", "event_ts": "x", "lat": }', '{"event_ts": "x", "city": "un', "[]", " ", None,
    ]
    fields = ("txn_id", "event_ts", "card_id", "amount")
    whole = records.flag_valid(records.parse_messages(_envelope(spark, values))).select("offset", *fields, "is_valid")
    alone = records.flag_valid(records.parse_messages(_envelope(spark, values), fields=fields)).drop("data")
    assert set(alone.columns) == {"partition", "offset", *fields, "json_str", "kafka_ts", "is_valid"}
    assert sorted(map(str, alone.select(whole.columns).collect())) == sorted(map(str, whole.collect()))
