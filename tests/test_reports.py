"""Rollup variants, summaries and data-quality reports against plain-Python versions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from paylayers.plans import analytics

MIN_US = 60_000_000
HOUR_US = 60 * MIN_US


@pytest.fixture(scope="module")
def messages(odd):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT "partition", "offset", value, "timestamp" FROM read_parquet('{odd}/txn_topic.parquet')"""
    ).fetchall()
    return [(p, o, None if v is None else bytes(v).decode("utf-8"), ts) for p, o, v, ts in rows]


@pytest.fixture(scope="module")
def silver_rows(messages):
    return bf.silver_rows(messages)


def _f(v):
    if v is None:
        return None
    return "nan" if math.isnan(v) else round(v, 6)


def _amount_sum(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    return math.nan if any(math.isnan(v) for v in vals) else sum(vals)


def _timed(rows):
    return [r for r in rows if r["event_time"] is not None]


def test_sliding_windows(spark, odd, silver_rows):
    groups = defaultdict(list)
    for r in _timed(silver_rows):
        us = bf.to_micros(r["event_time"])
        minute = us - us % MIN_US
        for k in range(5):
            groups[(r["card_id"], minute - k * MIN_US)].append(r["amount"])
    want = {(c, s, len(a), _f(bf.agg_amounts(a)[0]), _f(bf.agg_amounts(a)[2])) for (c, s), a in groups.items()}
    got = {(r.card_id, r.us, r.txn_count, _f(r.sum_amount), _f(r.max_amount)) for r in
           analytics.sliding_window_rollup(spark, odd).withColumn("us", F.unix_micros("window_start")).collect()}
    assert got == want


def test_gold_by_currency_and_approved(spark, odd, silver_rows):
    by_cur = bf.minute_rollup([dict(r, card_id=(r["card_id"], r["currency"])) for r in silver_rows])
    got = {((r.card_id, r.currency), r.us): r.txn_count for r in
           analytics.gold_by_currency(spark, odd).withColumn("us", F.unix_micros("window_start")).collect()}
    assert got == {k: v[0] for k, v in by_cur.items()}
    approved = bf.minute_rollup([r for r in silver_rows if r["status"] == "APPROVED"])
    got = {(r.card_id, r.us): (r.txn_count, _f(r.sum_amount)) for r in
           analytics.gold_approved_only(spark, odd).withColumn("us", F.unix_micros("window_start")).collect()}
    assert got == {k: (v[0], _f(v[1])) for k, v in approved.items()}


def test_category_hourly_and_currency_daily(spark, odd, silver_rows):
    hourly = defaultdict(list)
    daily = defaultdict(list)
    for r in _timed(silver_rows):
        us = bf.to_micros(r["event_time"])
        hourly[(r["category"], us - us % HOUR_US)].append(r)
        daily[(r["event_time"].date().isoformat(), r["currency"])].append(r)
    want_h = {(k[0], k[1], len(v), sum(x["status"] == "APPROVED" for x in v), _f(_amount_sum([x["amount"] for x in v])))
              for k, v in hourly.items()}
    got_h = {(r.category, r.us, r.txn_count, r.approved, _f(r.sum_amount)) for r in
             analytics.category_hourly_rollup(spark, odd).withColumn("us", F.unix_micros("hour_start")).collect()}
    assert got_h == want_h
    want_d = {(k[0], k[1], len(v), sum(x["amount"] is not None for x in v), _f(_amount_sum([x["amount"] for x in v])),
               _f(_amount_sum([x["amount"] for x in v if x["status"] == "APPROVED"]))) for k, v in daily.items()}
    got_d = {(r.day.isoformat(), r.currency, r.txns, r.amounts, _f(r.total), _f(r.approved_total))
             for r in analytics.currency_daily_totals(spark, odd).collect()}
    assert got_d == want_d


def test_card_summaries(spark, odd, silver_rows):
    per_card = defaultdict(list)
    per_user = defaultdict(list)
    per_merchant = defaultdict(list)
    for r in silver_rows:
        per_card[r["card_id"]].append(r)
        per_merchant[r["merchant"]].append(r)
        if r["user_id"] is not None:
            per_user[r["user_id"]].append(r)
    want = {}
    for card, rows in per_card.items():
        times = [bf.to_micros(x["event_time"]) for x in rows if x["event_time"] is not None]
        want[card] = (len(rows), sum(x["status"] == "DECLINED" for x in rows),
                      len({x["merchant"] for x in rows if x["merchant"] is not None}),
                      min(times) if times else None, max(times) if times else None)
    got = {r.card_id: (r.txns, r.declined, r.merchants, r.f, r.l) for r in analytics.card_activity_summary(spark, odd)
           .withColumn("f", F.unix_micros("first_event")).withColumn("l", F.unix_micros("last_event")).collect()}
    assert got == want
    got_u = {r.user_id: (r.txns, r.cards) for r in analytics.user_card_fanout(spark, odd).collect()}
    assert got_u == {u: (len(v), len({x["card_id"] for x in v if x["card_id"] is not None})) for u, v in per_user.items()}
    got_m = {r.merchant: (r.txns, r.declined, round(r.decline_rate, 9))
             for r in analytics.decline_rate_by_merchant(spark, odd).collect()}
    want_m = {}
    for m, v in per_merchant.items():
        d = sum(x["status"] == "DECLINED" for x in v)
        want_m[m] = (len(v), d, round(d / len(v), 9))
    assert got_m == want_m


def test_geo_grid_and_bursts(spark, odd, silver_rows):
    cells = Counter()
    declined = Counter()
    for r in silver_rows:
        if r["lat"] is not None and r["lon"] is not None:
            cell = (math.floor(r["lat"]), math.floor(r["lon"]))
            cells[cell] += 1
            declined[cell] += r["status"] == "DECLINED"
    got = {(r.lat_cell, r.lon_cell): (r.txns, r.declined) for r in analytics.geo_grid_counts(spark, odd).collect()}
    assert got == {c: (n, declined[c]) for c, n in cells.items()}
    gold = bf.minute_rollup(silver_rows)
    want_b = {(c, s): n for (c, s), (n, *_rest) in gold.items() if c is not None and n >= 5}
    got_b = {(r.card_id, r.us): r.txn_count for r in
             analytics.card_minute_bursts(spark, odd).withColumn("us", F.unix_micros("window_start")).collect()}
    assert got_b == want_b


def test_quality_reports(spark, odd, messages, silver_rows):
    known = set(bf.FIELDS)
    drift = Counter()
    for _, _, text, _ in messages:
        if text is None:
            continue
        try:
            obj = json.loads(text, object_pairs_hook=lambda pairs: pairs)
        except ValueError:
            continue
        if isinstance(obj, list) and (not obj or isinstance(obj[0], tuple)) and text.lstrip().startswith("{"):
            for key in {k for k, _ in obj} - known:
                drift[key] += 1
    got = {r.field: r.messages for r in analytics.schema_drift_fields(spark, odd).collect()}
    assert got == dict(drift)
    copies = Counter(r["txn_id"] for r in silver_rows)
    payloads = defaultdict(set)
    for r in silver_rows:
        payloads[r["txn_id"]].add(r["json_str"])
    want = {t: (n, len(payloads[t]), len(payloads[t]) == 1) for t, n in copies.items() if n > 1}
    got = {r.txn_id: (r.copies, r.payloads, r.resent_only) for r in analytics.repeated_txn_ids(spark, odd).collect()}
    assert got == want


def _object_pairs(text):
    try:
        obj = json.loads(text, object_pairs_hook=lambda pairs: pairs)
    except ValueError:
        return None
    if text.lstrip().startswith("{") and isinstance(obj, list) and (not obj or isinstance(obj[0], tuple)):
        return obj
    return None


def test_quarantine_reasons_and_amount_faults(spark, odd, messages):
    reasons = Counter()
    faults = {}
    for p, o, text, _ in messages:
        if text is None:
            reasons["null_value"] += 1
            continue
        pairs = _object_pairs(text)
        if pairs is None:
            reasons["not_an_object"] += 1
            continue
        d = dict(pairs)
        txn, ts = d.get("txn_id") is None, d.get("event_ts") is None
        if txn and ts:
            reasons["missing_both"] += 1
        elif txn:
            reasons["missing_txn_id"] += 1
        elif ts:
            reasons["missing_event_ts"] += 1
        else:
            a = d.get("amount")
            if a is None:
                faults[(p, o)] = "missing"
            elif isinstance(a, bool) or not isinstance(a, (int, float)):
                faults[(p, o)] = "not_a_number"
            elif math.isnan(a):
                faults[(p, o)] = "nan"
    got = {r.reason: r.messages for r in analytics.quarantine_reason_counts(spark, odd).collect()}
    assert got == dict(reasons)
    got_f = {(r.partition, r.offset): r.fault for r in analytics.amount_type_faults(spark, odd).collect()}
    assert got_f == faults


def test_lag_profile_and_top_cards(spark, odd, silver_rows):
    lags = defaultdict(list)
    for r in _timed(silver_rows):
        lags[r["partition"]].append((bf.to_micros(r["kafka_ts"]) - bf.to_micros(r["event_time"])) / 1e6)
    want = {p: (len(v), round(max(v), 6), sum(x > 300 for x in v), sum(x < 0 for x in v)) for p, v in lags.items()}
    got = {r.partition: (r.rows, round(r.max_lag_s, 6), r.late_rows, r.early_rows)
           for r in analytics.event_lag_profile(spark, odd).collect()}
    assert got == want
    counts = Counter()
    for r in _timed(silver_rows):
        if r["card_id"] is not None:
            us = bf.to_micros(r["event_time"])
            counts[(us - us % HOUR_US, r["card_id"])] += 1
    by_hour = defaultdict(list)
    for (h, c), n in counts.items():
        by_hour[h].append((-n, c.encode(), c, n))
    want_top = set()
    for h, items in by_hour.items():
        for rank, (_, _, c, n) in enumerate(sorted(items)[:10], start=1):
            want_top.add((h, rank, c, n))
    got_top = {(r.us, r.rank, r.card_id, r.txn_count) for r in
               analytics.top_cards_by_hour(spark, odd).withColumn("us", F.unix_micros("hour_start")).collect()}
    assert got_top == want_top


def _landed(tables, name, cols):
    con = duckdb.connect()
    return con.execute(f"SELECT {cols} FROM read_parquet('{tables}/{name}.parquet')").fetchall()


def test_bronze_replay_matches_brute_force(spark, odd):
    from paylayers.plans import layers

    seen = {}
    for value, ts, topic, p, o in _landed(odd, "bronze_landed", 'value, kafka_ts, topic, "partition", "offset"'):
        seen[(topic, p, o)] = (p, o, value, ts)
    want = bf.minute_rollup(bf.silver_rows(seen.values()))
    got = {(r.card_id, r.us): (r.txn_count, _f(r.sum_amount), _f(r.max_amount)) for r in
           layers.bronze_replay(spark, odd).withColumn("us", F.unix_micros("window_start")).collect()}
    assert got == {k: (v[0], _f(v[1]), _f(v[3])) for k, v in want.items()}


def _best_published(tables):
    best = {}
    for card, ws, we, n, s, a, m in _landed(tables, "gold_landed", "card_id, window_start, window_end, txn_count, "
                                                                   "sum_amount, avg_amount, max_amount"):
        key = (card, bf.to_micros(ws))
        rank = (n, -math.inf if s is None else (math.inf if math.isnan(s) else s))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (n, s, m))
    return {k: v[1] for k, v in best.items()}


def test_hourly_from_gold_matches_brute_force(spark, odd):
    from paylayers.plans import layers

    hours = defaultdict(list)
    for (card, start), row in _best_published(odd).items():
        hours[(card, start - start % HOUR_US)].append(row)
    want = {}
    for key, rows in hours.items():
        sums = [s for _, s, _ in rows if s is not None]
        maxes = [m for _, _, m in rows if m is not None]
        want[key] = (len(rows), sum(n for n, _, _ in rows), _f(_amount_sum(sums)),
                     _f(None if not maxes else (math.nan if any(math.isnan(x) for x in maxes) else max(maxes))))
    got = {(r.card_id, r.us): (r.minutes, r.txn_count, _f(r.sum_amount), _f(r.max_amount)) for r in
           layers.card_hourly_from_gold(spark, odd).withColumn("us", F.unix_micros("hour_start")).collect()}
    assert got == want


def test_upsert_matches_brute_force(spark, odd):
    from paylayers.plans import layers

    recomputed = {(r.card_id, r.us): r.txn_count for r in
                  layers.bronze_replay(spark, odd).withColumn("us", F.unix_micros("window_start")).collect()}
    want = dict(recomputed)
    for key, (n, _, _) in _best_published(odd).items():
        want.setdefault(key, n)
    got = {(r.card_id, r.us): r.txn_count for r in
           layers.gold_upsert_replayed(spark, odd).withColumn("us", F.unix_micros("window_start")).collect()}
    assert got == want


def test_reasons_sum_to_quarantine(spark, medium):
    from paylayers.plans import medallion

    total = analytics.quarantine_reason_counts(spark, medium).agg(F.sum("messages")).first()[0]
    assert total == medallion.quarantine_routing(spark, medium).count()


def test_unparseable_times_and_filled_series(spark, odd, silver_rows):
    from paylayers.plans import medallion

    want = {(r["partition"], r["offset"], r["event_ts"], r["txn_id"], r["card_id"])
            for r in silver_rows if r["event_time"] is None}
    got = {tuple(r) for r in medallion.unparseable_time_rows(spark, odd).collect()}
    assert got == want
    gold = {k: v for k, v in bf.minute_rollup(silver_rows).items() if k[0] is not None}
    spans = defaultdict(list)
    for card, start in gold:
        spans[card].append(start)
    want_series = {}
    for card, starts in spans.items():
        for m in range(min(starts), max(starts) + MIN_US, MIN_US):
            n, s, _, _ = gold.get((card, m), (0, None, None, None))
            want_series[(card, m)] = (n, _f(s))
    got_series = {(r.card_id, r.us): (r.txn_count, _f(r.sum_amount)) for r in
                  analytics.card_minute_series_filled(spark, odd).withColumn("us", F.unix_micros("window_start")).collect()}
    assert got_series == want_series
