"""Reconciling, repairing and erasing in stored layers, and recoveries of declined payments,
against plain-Python versions."""

from __future__ import annotations

import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from paylayers.operators import repair
from paylayers.plans import analytics, layers
from paylayers.plans.common import silver
from paylayers.schemas import BRONZE_SCHEMA, QUARANTINE_SCHEMA, SILVER_SCHEMA


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _layers(spark, tables):
    return [
        spark.read.schema(schema).parquet(f"{tables}/{name}.parquet")
        for name, schema in (("bronze_landed", BRONZE_SCHEMA), ("silver_evening", SILVER_SCHEMA),
                             ("quarantine_evening", QUARANTINE_SCHEMA))
    ]


def _messages(rows, time, text):
    return {tuple(r) for r in rows.select(F.unix_micros(time), text).collect()}


def test_reconciliation_counts_each_message_once(spark, tables):
    bronze, silver_rows, quarantine = _layers(spark, tables)
    b = _messages(bronze, "kafka_ts", "value")
    s = _messages(silver_rows, "kafka_ts", "json_str")
    q = _messages(quarantine, "bad_ingest_ts", "bad_json")
    counts = [Counter(us // 60_000_000 for us, _ in part) for part in (b, s, q, b - s - q, (s | q) - b)]
    expected = {(m, *(c[m] for c in counts)) for m in set().union(*counts)}
    got = layers.bronze_silver_reconciliation(spark, tables)
    minute = (F.unix_micros("minute_start") / 60_000_000).cast("long")
    assert {tuple(r) for r in got.select(minute, "bronze", "silver", "quarantine", "lost", "extra").collect()} == expected


def test_repaired_layers_lack_nothing_and_stay_as_they_are(spark, tables):
    bronze, silver_rows, quarantine = _layers(spark, tables)
    root = tempfile.mkdtemp(prefix="paylayers-repair-")
    repair.repair_layers(bronze, silver_rows, quarantine, f"{root}/once")
    fixed = spark.read.parquet(f"{root}/once/silver"), spark.read.parquet(f"{root}/once/quarantine")
    assert repair.reconcile(bronze, *fixed).where("lost > 0").count() == 0
    assert fixed[0].count() == len(_messages(fixed[0], "kafka_ts", "json_str"))
    assert _messages(fixed[0], "kafka_ts", "json_str") >= _messages(silver_rows, "kafka_ts", "json_str")
    repair.repair_layers(bronze, *fixed, f"{root}/twice")
    for name, before in zip(("silver", "quarantine"), fixed):
        assert_same(spark_rows(spark.read.parquet(f"{root}/twice/{name}")), spark_rows(before))


def test_erasure_removes_whole_ids_only(spark, tables):
    word = re.compile(r"(?<![A-Za-z0-9_])user_1000(?![A-Za-z0-9_])")
    expected = Counter()
    for layer, rows, time, text in zip(("bronze", "silver", "quarantine"), _layers(spark, tables),
                                       ("kafka_ts", "kafka_ts", "bad_ingest_ts"), ("value", "json_str", "bad_json")):
        for us, value in rows.select(F.unix_micros(time), text).collect():
            if value is None or not word.search(value):
                expected[layer, us, value] += 1
    got = layers.erase_user_from_layers(spark, tables).select("layer", F.unix_micros("kafka_ts"), "json_str")
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_erasure_reads_escaped_ids_and_spares_longer_ones(spark):
    # Made-up messages: an escaped id, a longer id, a cut-off message, and no text at all.
    texts = ['{"user_id":"user_\\u0031000"}', '{"user_id":"user_10001"}', '{"user_id":"user_1000', None, '{"a":"xuser_1000"}']
    rows = spark.createDataFrame([(t, None) for t in texts], QUARANTINE_SCHEMA)
    kept = [r.bad_json for r in repair.without_users(rows, "bad_json", ["user_1000"]).collect()]
    assert kept == [texts[1], texts[3], texts[4]]


def test_recoveries_match_a_search_through_all_payments(spark, medium):
    rows = silver(spark, medium).where("card_id is not null and merchant is not null and event_time is not null")
    fields = rows.selectExpr("unix_micros(event_time) as t", "partition", "offset", "card_id", "merchant", "status").collect()
    approved = defaultdict(list)
    for r in sorted(fields):
        if r.status == "APPROVED":
            approved[r.card_id, r.merchant].append(r)
    expected = set()
    for r in fields:
        if r.status == "DECLINED":
            hit = next((a for a in approved[r.card_id, r.merchant] if r.t < a.t <= r.t + 1_800_000_000), None)
            expected.add((r.partition, r.offset, *((hit.partition, hit.offset, (hit.t - r.t) / 1e6) if hit else (None,) * 3)))
    got = analytics.declined_payment_recovery(spark, medium).select(
        "partition", "offset", "approved_partition", "approved_offset", "wait_s").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(e[2] is not None for e in expected)


def test_merchant_rollup_and_preview_keep_the_silver_values(spark, tables):
    rows = silver(spark, tables)
    totals = Counter(r.merchant for r in rows.where("event_time is not null").select("merchant").collect())
    rollup = analytics.merchant_minute_rollup(spark, tables).groupBy("merchant").agg(F.sum("txn_count").alias("n"))
    assert {r.merchant: r.n for r in rollup.collect()} == totals

    from paylayers.plans.medallion import silver_preview

    columns = ["partition", "offset", "event_time", "card_id", "amount", "merchant", "status"]
    preview = silver_preview(spark, tables)
    assert preview.columns == columns
    assert_same(spark_rows(preview), spark_rows(rows.select(*columns)))
