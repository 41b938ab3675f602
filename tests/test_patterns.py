"""Card testing, rises of declines and as-of windows against plain scans, and replaced layers."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from paylayers.operators.asof import with_last_window
from paylayers.operators.patterns import decline_rises, tried_cards
from paylayers.plans import analytics, layers
from paylayers.plans.common import silver
from paylayers.schemas import SILVER_SCHEMA
from paylayers.sinks.snapshots import publish_version, read_version, replace_layer, versions, write_version

MINUTE = 60_000_000
FIELDS = ["partition", "offset", "card_id", "merchant", "currency", "amount", "status"]


def by_key(rows, key):
    """Plain rows per key in order of (event time, partition, offset)."""
    found = defaultdict(list)
    for r in rows.select(*FIELDS, F.unix_micros("event_time").alias("t")).collect():
        if r[key] is not None and r.t is not None:
            found[r[key]].append(r)
    return {k: sorted(v, key=lambda r: (r.t, r.partition, r.offset)) for k, v in found.items()}


def is_paid(r):
    return r.status == "APPROVED" and r.currency is not None and r.amount is not None and 0 < r.amount < math.inf


def scanned_cards(rows):
    found = set()
    for payments in by_key(rows, "card_id").values():
        for i, large in enumerate(payments):
            declines = [j for j in range(i) if payments[j].status == "DECLINED"]
            if not declines or not is_paid(large):
                continue
            small = [s for s in payments[: declines[-1]] if is_paid(s) and s.currency == large.currency
                     and large.t - s.t <= 10 * MINUTE and 20 * s.amount <= large.amount]
            if small:
                d = payments[declines[-1]]
                found.add((large.partition, large.offset, d.partition, d.offset, small[-1].partition, small[-1].offset))
    return found


def scanned_rises(rows):
    found = set()
    for merchant, payments in by_key(rows, "merchant").items():
        level, run = 0, []
        for r in [*payments, None]:
            level = 0 if r is None else max(0, level + (2 if r.status == "DECLINED" else -1))
            if level:
                run.append((r, level))
                continue
            if run and max(n for _, n in run) >= 15:
                first = run[0][0]
                found.add((merchant, first.partition, first.offset, first.t, next(r.t for r, n in run if n >= 15),
                           max(n for _, n in run), len(run)))
            run = []
    return found


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up payments of few cards and merchants, with ties in time and odd values."""
    rng, start = random.Random(5), datetime(2024, 3, 4, tzinfo=timezone.utc)
    rows = []
    for i in range(6000):
        at = None if i % 97 == 0 else start + timedelta(seconds=rng.randrange(0, 20_000))
        amount = rng.choice([0.5, 1.0, 3.0, 9.0, 20.0, 60.0, 61.0, 500.0, None, math.nan, math.inf, -5.0, 0.0])
        status = rng.choice(["APPROVED", "APPROVED", "DECLINED", "declined", None])
        rows.append((i % 3, i, rng.choice(["a", "a", "b", "", None]), rng.choice(["m", "n", None]), rng.choice(["USD", "EUR", None]),
                     amount, status, at))
    columns = "partition int, offset long, card_id string, merchant string, currency string, amount double, status string"
    return spark.createDataFrame(rows, columns + ", event_time timestamp").repartition(5).cache()


def patterns(df):
    return {tuple(r) for r in df.select("partition", "offset", "decline_partition", "decline_offset", "small_partition", "small_offset").collect()}


def rises(df):
    micros = [F.unix_micros(c) for c in ("started_at", "detected_at")]
    return {tuple(r) for r in df.select("merchant", "partition", "offset", *micros, "peak", "payments").collect()}


def test_made_up_patterns_equal_plain_scans(busy):
    expected = scanned_cards(busy)
    assert patterns(tried_cards(busy)) == expected and len(expected) > 50
    expected = scanned_rises(busy)
    assert rises(decline_rises(busy, piece_us=MINUTE)) == expected and expected


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_stored_patterns_equal_plain_scans(spark, request, tables):
    tables = request.getfixturevalue(tables)
    rows = silver(spark, tables).cache()
    assert patterns(analytics.card_testing_patterns(spark, tables)) == scanned_cards(rows)
    assert rises(analytics.decline_rate_changepoints(spark, tables)) == scanned_rises(rows)


def order_of(amount):
    """NULL lowest and NaN highest."""
    return (0, 0) if amount is None else (2, 0) if math.isnan(amount) else (1, amount)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_last_window_equals_a_search(spark, request, tables):
    tables = request.getfixturevalue(tables)
    windows = defaultdict(list)
    for g in spark.read.parquet(f"{tables}/gold_landed.parquet").collect():
        windows[g.card_id].append((g.window_end, g.txn_count, order_of(g.sum_amount)))
    payments = {(r.kafka_ts, r.json_str): r for r in spark.read.parquet(f"{tables}/silver_evening.parquet").collect()}
    found = layers.payment_with_last_window(spark, tables).collect()
    assert len(found) == len(payments)
    for r in found:
        ended = [] if r.card_id is None else [w for w in windows[r.card_id] if w[0] <= r.kafka_ts]
        expected = max(ended) if ended else (None, None, (0, 0))
        assert (r.window_end, r.txn_count, order_of(r.sum_amount)) == expected
        assert r.card_id == payments[r.kafka_ts, r.json_str].card_id


def test_last_window_without_gold_or_payments(spark):
    gold = spark.createDataFrame([], "card_id string, window_end timestamp, txn_count long, sum_amount double")
    payments = spark.createDataFrame([("a", datetime(2024, 3, 4)), (None, None)], "card_id string, kafka_ts timestamp")
    assert [r.window_end for r in with_last_window(payments, gold).collect()] == [None, None]
    assert with_last_window(payments.limit(0), gold).collect() == []


def test_readers_see_one_complete_version(spark, tmp_path):
    layer = str(tmp_path / "layer")
    schema = spark.range(1).schema
    with pytest.raises(FileNotFoundError):
        read_version(spark, layer, schema)
    assert replace_layer(spark.range(5), layer) == 1
    earlier = read_version(spark, layer, schema)
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("part-*")}
    assert replace_layer(read_version(spark, layer, schema).where("id > 2"), layer) == 2
    unfinished = write_version(spark.range(99), layer)
    assert earlier.count() == 5 and read_version(spark, layer, schema).count() == 2
    assert read_version(spark, layer, schema, 1).count() == 5 and len(versions(spark, layer)) == 2
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())
    (tmp_path / "layer" / unfinished / "_SUCCESS").unlink()
    with pytest.raises(ValueError):
        publish_version(spark, layer, unfinished)
    # A writer that stopped within its pointer leaves one without an end of line.
    (tmp_path / "layer" / "_versions" / "3").write_text("data-")
    assert read_version(spark, layer, schema).count() == 2
    assert replace_layer(spark.range(7), layer) == 4 and read_version(spark, layer, schema).count() == 7


def test_replaced_silver(spark, small):
    found = layers.layer_snapshots(spark, small)
    stored = spark.read.schema(SILVER_SCHEMA).parquet(f"{small}/silver_evening.parquet")
    counts = {(r.version, r.is_current): r["count"] for r in found.groupBy("version", "is_current").count().collect()}
    assert counts == {(1, False): stored.count(), (2, True): stored.select("kafka_ts", "json_str").distinct().count()}
