"""Layer jobs against DuckDB reference SQL and plain-Python versions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_rows, spark_rows
from paylayers.operators import layers as ops
from paylayers.plans import analytics, layers
from paylayers.schemas import BRONZE_SCHEMA, GOLD_SCHEMA

REFERENCE = [
    ("partition_throughput", analytics.partition_throughput, analytics.PARTITION_THROUGHPUT_SQL),
    ("layer_scan", layers.layer_scan, layers.LAYER_SCAN_SQL),
    ("bronze_offset_dedup", layers.bronze_offset_dedup, layers.BRONZE_OFFSET_DEDUP_SQL),
    ("bronze_offset_gaps", layers.bronze_offset_gaps, layers.BRONZE_OFFSET_GAPS_SQL),
    ("gold_from_silver_layer", layers.gold_from_silver_layer, layers.GOLD_FROM_SILVER_LAYER_SQL),
    ("sink_csv_roundtrip", layers.sink_csv_roundtrip, layers.SINK_CSV_ROUNDTRIP_SQL),
    ("publish_once", layers.publish_once, layers.PUBLISH_ONCE_SQL),
]


@pytest.mark.parametrize("name,query,sql", REFERENCE, ids=[r[0] for r in REFERENCE])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_against_reference_sql(spark, request, which, name, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(spark_rows(query(spark, tables)), duck_rows(sql, tables))


def test_offset_gaps_small_buckets(spark, odd):
    """Bucketing must not change the gaps: tiny buckets force gaps across bucket edges."""
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{odd}/bronze_landed.parquet")
    assert_same(spark_rows(ops.offset_gaps(bronze, chunk=7)), spark_rows(ops.offset_gaps(bronze)))


def test_offset_gaps_made_up(spark):
    # Made-up offsets with two gaps and a repeated offset.
    rows = [("t", 0, o) for o in (1, 2, 5, 6, 10, 10, 11)] + [("t", 1, o) for o in (3, 4)]
    df = spark.createDataFrame([(None, None, None, t, p, o) for t, p, o in rows],
                               "key string, value string, kafka_ts timestamp, topic string, partition int, offset bigint")
    got = {tuple(r) for r in ops.offset_gaps(df, chunk=4).collect()}
    assert got == {("t", 0, 3, 4, 2), ("t", 0, 7, 9, 3)}


def test_upsert_prefers_recomputed_and_best_published(spark):
    # Made-up published and recomputed windows.
    schema = GOLD_SCHEMA
    ts = F.to_timestamp(F.lit("2024-03-03 18:00:00"))
    base = spark.createDataFrame(
        [("c1", 3, 1.0), ("c1", 5, None), ("c1", 5, 2.0), (None, 1, 1.0), ("c2", 2, 9.0)],
        "card_id string, txn_count long, sum_amount double",
    ).select("card_id", ts.alias("window_start"), (ts + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
             "txn_count", "sum_amount", F.col("sum_amount").alias("avg_amount"), F.col("sum_amount").alias("max_amount"))
    published = base.select(*schema.fieldNames())
    recomputed = published.where(F.col("card_id") == "c2").withColumn("txn_count", F.lit(7).cast("long"))
    got = {(r.card_id, r.txn_count, r.sum_amount) for r in ops.upsert_windows(published, recomputed).collect()}
    assert got == {("c1", 5, 2.0), (None, 1, 1.0), ("c2", 7, 9.0)}


def test_card_hourly_from_gold(spark, medium):
    out = layers.card_hourly_from_gold(spark, medium)
    gold = spark.read.parquet(f"{medium}/gold_landed.parquet")
    best = ops.best_published_window(gold)
    assert out.agg(F.sum("minutes")).first()[0] == best.count()
    assert out.agg(F.sum("txn_count")).first()[0] == best.agg(F.sum("txn_count")).first()[0]


def test_layer_retention_keeps_newest(spark, medium):
    plan = layers.layer_retention(spark, medium, keep=5)
    per_folder = Counter(r.folder for r in plan.where("kept").collect())
    files = spark.read.parquet(f"{medium}/layer_files.parquet").where("not is_dir")
    totals = Counter(r.folder for r in files.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder")).collect())
    assert per_folder == Counter({f: min(5, n) for f, n in totals.items()})
    newest_dropped = plan.join(files, "path").where("not kept").groupBy("folder").agg(F.max("modified_at").alias("m"))
    oldest_kept = plan.join(files, "path").where("kept").groupBy("folder").agg(F.min("modified_at").alias("k"))
    assert newest_dropped.join(oldest_kept, "folder").where("m > k").count() == 0


def test_replay_counts_each_message_once(spark, medium):
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{medium}/bronze_landed.parquet")
    q, s, g = ops.replay_layers(bronze)
    distinct = bronze.dropDuplicates(["topic", "partition", "offset"]).count()
    assert q.count() + s.count() == distinct
    assert g.agg(F.sum("txn_count")).first()[0] == s.where("event_time is not null").count()


def test_replay_range_filter(spark, medium):
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{medium}/bronze_landed.parquet")
    lo, hi = "2024-03-03 19:00:00", "2024-03-03 20:00:00"
    q, s, _ = ops.replay_layers(bronze, lo, hi)
    want = bronze.where((F.col("kafka_ts") >= F.lit(lo).cast("timestamp")) & (F.col("kafka_ts") < F.lit(hi).cast("timestamp")))
    assert q.count() + s.count() == want.dropDuplicates(["topic", "partition", "offset"]).count()


def test_restatement_audit_made_up(spark):
    # Made-up published and recomputed windows covering each status.
    cols = "card_id string, window_start timestamp, window_end timestamp, txn_count long, " \
           "sum_amount double, avg_amount double, max_amount double"
    t = F.to_timestamp(F.lit("2024-03-03 18:00:00"))

    def frame(rows):
        df = spark.createDataFrame(rows, "card_id string, m int, txn_count long, sum_amount double")
        start = t + F.make_interval(mins=F.col("m"))
        return df.select("card_id", start.alias("window_start"), (start + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                         "txn_count", "sum_amount", F.col("sum_amount").alias("avg_amount"),
                         F.col("sum_amount").alias("max_amount")).select(*[c.split()[0] for c in cols.split(", ")])

    published = frame([("a", 0, 2, 3.0), ("a", 1, 1, None), (None, 2, 1, 1.0), ("b", 3, 1, 1.0), ("c", 4, 1, float("nan"))])
    recomputed = frame([("a", 0, 2, 3.0), ("a", 1, 1, 5.0), (None, 2, 2, 1.0), ("d", 5, 1, 1.0), ("c", 4, 1, float("nan"))])
    got = {(r.card_id, r.status) for r in ops.restatement_audit(published, recomputed).collect()}
    assert got == {("a", "changed"), (None, "changed"), ("b", "only_published"), ("d", "only_recomputed")}


def test_restatement_audit_counts(spark, medium):
    out = layers.gold_restatement_audit(spark, medium)
    published = ops.best_published_window(spark.read.parquet(f"{medium}/gold_landed.parquet")).count()
    only_pub = out.where("status = 'only_published'").count()
    changed = out.where("status = 'changed'").count()
    assert only_pub + changed <= published
    assert out.where("status is null").count() == 0


def test_watermark_delay_profile(spark, medium):
    out = analytics.watermark_delay_profile(spark, medium).collect()
    lag = analytics.event_lag_profile(spark, medium).collect()
    by_part = {r.partition: r for r in lag}
    for r in out:
        assert r.rows == by_part[r.partition].rows
        assert abs(r.late_share_300s * r.rows - by_part[r.partition].late_rows) < 0.5
        assert r.late_share_60s >= r.late_share_300s >= r.late_share_600s >= r.late_share_1800s
        assert r.p50_lag_s <= r.p90_lag_s <= r.p99_lag_s <= r.p999_lag_s


def test_replay_range_ignores_session_time_zone(spark, medium):
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{medium}/bronze_landed.parquet")
    lo, hi = "2024-03-03 19:00:00", "2024-03-03 20:00:00"
    utc = ops.replay_layers(bronze, lo, hi)[1].count()
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = ops.replay_layers(bronze, lo, hi)[1].count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == shifted
