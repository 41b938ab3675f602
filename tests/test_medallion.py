"""Batch layers against plain-Python versions of the parse, validate, time and rollup rules."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from paylayers.plans import medallion


def _messages(tables):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT "partition", "offset", value, "timestamp" FROM read_parquet('{tables}/txn_topic.parquet')"""
    ).fetchall()
    return [(p, o, None if v is None else bytes(v).decode("utf-8"), ts) for p, o, v, ts in rows]


def _same_float(a, b):
    return (a is None and b is None) or (a is not None and b is not None and (
        (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_silver_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {(r["partition"], r["offset"]): r for r in bf.silver_rows(_messages(tables))}
    got = medallion.silver_typing(spark, tables).withColumn("us", F.unix_micros("event_time")).collect()
    assert len(got) == len(want)
    for row in got:
        w = want[(row.partition, row.offset)]
        for f in ("txn_id", "user_id", "card_id", "merchant", "category", "currency", "status", "city", "country",
                  "json_str"):
            assert row[f] == w[f], f
        for f in ("amount", "lat", "lon"):
            assert _same_float(row[f], w[f]), f
        assert row.us == (None if w["event_time"] is None else bf.to_micros(w["event_time"]))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_gold_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    want = bf.minute_rollup(bf.silver_rows(_messages(tables)))
    got = medallion.gold_minute_rollup(spark, tables).withColumn("us", F.unix_micros("window_start")).collect()
    assert len(got) == len(want)
    for r in got:
        count, s, a, m = want[(r.card_id, r.us)]
        assert r.txn_count == count
        assert _same_float(r.sum_amount, s) and _same_float(r.avg_amount, a) and _same_float(r.max_amount, m)
        assert (r.window_end - r.window_start).total_seconds() == 60


def test_layer_laws(spark, odd):
    bronze = medallion.bronze_landing(spark, odd)
    silver = medallion.silver_typing(spark, odd)
    quarantine = medallion.quarantine_routing(spark, odd)
    mirror = medallion.payload_csv_mirror(spark, odd)
    gold = medallion.gold_minute_rollup(spark, odd)
    assert bronze.count() == silver.count() + quarantine.count()
    assert mirror.count() == silver.count()
    assert gold.agg(F.sum("txn_count")).first()[0] == silver.where("event_time is not null").count()
    ids = silver.select("partition", "offset").union(quarantine.select("partition", "offset"))
    assert ids.exceptAll(bronze.select("partition", "offset")).count() == 0


def test_bronze_keeps_text_and_metadata(spark, odd):
    con = duckdb.connect()
    want = Counter(
        (None if k is None else bytes(k).decode(), None if v is None else bytes(v).decode(), p, o)
        for k, v, p, o in con.execute(
            f"""SELECT key, value, "partition", "offset" FROM read_parquet('{odd}/txn_topic.parquet')""").fetchall()
    )
    got = Counter(tuple(r) for r in medallion.bronze_landing(spark, odd).select("key", "value", "partition", "offset").collect())
    assert got == want


def test_mirror_round_trips_payload_text(spark, odd):
    mirror = medallion.payload_csv_mirror(spark, odd)
    parsed = medallion.json_payload_parse(spark, odd).join(
        medallion.required_field_validation(spark, odd).where("is_valid"), ["partition", "offset"]
    ).select(*mirror.columns)
    assert mirror.exceptAll(parsed).count() == 0 and parsed.exceptAll(mirror).count() == 0


def test_unparseable_times_are_the_null_times_of_silver(spark, small):
    rows = medallion.unparseable_time_rows(spark, small)
    silver = medallion.silver_typing(spark, small).where("event_time is null")
    assert rows.count() == silver.count()


def test_batch_layers_job(spark, small, tmp_path):
    from paylayers.config import JobConfig
    from paylayers.plans.common import topic

    env = topic(spark, small)
    folders = medallion.run_batch_layers(spark, env, str(tmp_path / "plain"))
    routed = medallion.run_batch_layers(
        spark, env, str(tmp_path / "routed"),
        JobConfig(output_path=str(tmp_path / "routed"), quarantine_unparseable_time=True))
    count = {k: spark.read.parquet(v).count() for k, v in folders.items() if k != "raw_csv"}
    count_r = {k: spark.read.parquet(v).count() for k, v in routed.items() if k != "raw_csv"}
    untimed = medallion.unparseable_time_rows(spark, small).count()
    assert count["bronze"] == env.count() == count["silver"] + count["quarantine"]
    assert count_r["silver"] == count["silver"] - untimed
    assert count_r["quarantine"] == count["quarantine"] + untimed
    assert count_r["gold"] == count["gold"]
    assert spark.read.parquet(routed["silver"]).where("event_time is null").count() == 0
