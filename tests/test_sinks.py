"""Publishing, retention, compaction and CSV round trips."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from paylayers.config import JobConfig
from paylayers.schemas import PAYLOAD_SCHEMA
from paylayers.session import HadoopFS
from paylayers.sinks.compaction import compact_layer
from paylayers.sinks.publish import apply_retention, parse_batch_id, publish_batch, write_batches
from paylayers.sources.layers import read_layer


def _fresh():
    return tempfile.mkdtemp(prefix="paylayers-sink-")


def _files(folder):
    return sorted(n for n in os.listdir(folder) if not n.startswith((".", "_")))


def test_republished_batch_replaces_its_output(spark):
    layer = f"{_fresh()}/silver"
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    from datetime import datetime, timezone
    publish_batch(df, 3, layer, "silver", stamp=datetime(2024, 1, 1, 0, 0, 0, tzinfo=timezone.utc))
    publish_batch(df.where("id < 5"), 3, layer, "silver", stamp=datetime(2024, 1, 1, 0, 0, 5, tzinfo=timezone.utc))
    names = _files(layer)
    assert names == ["silver_20240101_000005_3.parquet"]
    assert spark.read.parquet(layer).count() == 5


def test_empty_batch_still_publishes_one_file(spark):
    root = _fresh()
    empty = spark.createDataFrame([], PAYLOAD_SCHEMA)
    publish_batch(empty, 0, f"{root}/silver", "silver")
    publish_batch(empty, 0, f"{root}/raw_csv", "raw", fmt="csv")
    assert len(_files(f"{root}/silver")) == 1 and spark.read.parquet(f"{root}/silver").count() == 0
    csv_files = _files(f"{root}/raw_csv")
    assert len(csv_files) == 1
    with open(f"{root}/raw_csv/{csv_files[0]}", encoding="utf-8") as fh:
        assert fh.read().strip() == ",".join(PAYLOAD_SCHEMA.fieldNames())


def test_skip_empty_batches_is_opt_in(spark):
    root = _fresh()
    assert publish_batch(spark.createDataFrame([], PAYLOAD_SCHEMA), 0, f"{root}/s", "s", skip_empty=True) == []
    assert not os.path.exists(f"{root}/s")


def test_retention_keeps_newest_by_batch_order(spark):
    root = _fresh()
    layer = f"{root}/gold"
    fs = HadoopFS(spark, layer)
    own = set()
    for b in range(12):
        [path] = publish_batch(spark.range(1), b, layer, "gold")
        fs.set_mtime(path, 1_700_000_000_000 + b * 1000)
        own.add(path)
    os.makedirs(f"{layer}/subdir")
    deleted = apply_retention(spark, layer, 3, "gold", own=own)
    assert len(deleted) == 9 and len(own) == 3
    assert sorted(parse_batch_id(n) for n in _files(layer) if n.endswith(".parquet")) == [9, 10, 11]
    assert os.path.isdir(f"{layer}/subdir")


def test_files_of_other_runs_are_never_deleted(spark):
    layer = f"{_fresh()}/silver"
    publish_batch(spark.range(5), 0, layer, "silver")
    [first] = publish_batch(spark.range(3), 1, layer, "silver")
    own = set(publish_batch(spark.range(4), 1, layer, "silver") + publish_batch(spark.range(2), 2, layer, "silver"))
    # The first attempt of batch 1 leaves the layer, but its rows aren't lost.
    assert [spark.read.parquet(str(p)).count() for p in Path(layer).glob(f"_superseded_silver/*/{Path(first).name}")] == [3]
    apply_retention(spark, layer, 1, "silver", own=own)
    assert sorted(parse_batch_id(n) for n in _files(layer)) == [0, 2]


def test_retention_edge_cases(spark):
    assert apply_retention(spark, f"{_fresh()}/missing", 3, own=set()) == []
    with pytest.raises(ValueError):
        apply_retention(spark, _fresh(), 0, own=set())
    with pytest.raises(ValueError):
        JobConfig(max_files_per_sink=0)
    with pytest.raises(ValueError):
        publish_batch(spark.range(1), 0, f"{_fresh()}/x", "x", fmt="json")


def test_csv_round_trip_keeps_every_text(spark):
    # Made-up records with padding, empty text, quotes, commas, newlines and non-ASCII text.
    rows = [
        ("  pad  ", "", None, '"quoted"', "a,b", "line1\nline2", 1.25, "usd", " APPROVED", "Łódź 東京", "", -0.0, 1e300),
        ("\\", "\"", "x\r\ny", ",", "'", "tab\there", float("nan"), None, None, "é" * 3000, "N", None, -1.5),
    ]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    layer = f"{_fresh()}/raw_csv"
    publish_batch(df, 0, layer, "raw", fmt="csv")
    back = read_layer(spark, layer, PAYLOAD_SCHEMA, fmt="csv")
    assert_same(spark_rows(back, digits=12), spark_rows(df, digits=12))


def test_csv_round_trip_of_payment_records(spark, odd):
    from paylayers.plans.layers import sink_csv_roundtrip

    records = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{odd}/payment_records.parquet")
    assert_same(spark_rows(sink_csv_roundtrip(spark, odd), digits=12), spark_rows(records, digits=12))


def test_compaction_keeps_rows_and_reduces_files(spark, medium):
    layer = f"{_fresh()}/silver"
    rows = spark.read.parquet(f"{medium}/silver_landed.parquet")
    rows.repartition(17).write.parquet(layer)
    before = _files(layer)
    compacted = compact_layer(spark, layer, f"{layer}_compacted", rows.schema)
    assert 1 <= len(_files(compacted)) < len(before)
    assert _files(layer) == before
    assert Counter(spark_rows(spark.read.parquet(compacted))) == Counter(spark_rows(rows))
    assert compact_layer(spark, compacted, f"{layer}_again", rows.schema) == compacted
    assert not os.path.exists(f"{layer}_again")


def test_batch_of_several_files_is_replaced_whole(spark):
    layer = f"{_fresh()}/silver"
    for batch_id in (3, 30, 13):
        publish_batch(spark.range(40), batch_id, layer, "silver", files=4)
    publish_batch(spark.range(7), 3, layer, "silver", files=2)
    assert Counter(parse_batch_id(n) for n in _files(layer)) == {3: 2, 30: 4, 13: 4}
    assert spark.read.parquet(layer).count() == 87


def test_backfilled_batches_get_one_file_each(spark):
    layer = f"{_fresh()}/raw_csv"
    rows = spark.range(100).select(F.col("id").cast("string").alias("txn_id"), (F.col("id") % 5).alias("batch"))
    write_batches(rows, layer, "batch")
    assert [len([n for n in _files(f"{layer}/batch={b}") if n.endswith(".csv")]) for b in range(5)] == [1] * 5
    assert spark.read.option("header", True).csv(layer).count() == 100


def test_retention_plan_agrees_with_retention(spark):
    from paylayers.sinks.publish import listing_frame, retention_plan

    layer = f"{_fresh()}/bronze"
    fs = HadoopFS(spark, layer)
    own = set()
    for b in range(7):
        [path] = publish_batch(spark.range(1), b, layer, "bronze")
        fs.set_mtime(path, 1_700_000_000_000 + (b % 4) * 1000 + b)
        own.add(path)
    planned = {r.path.rsplit("/", 1)[-1] for r in retention_plan(listing_frame(spark, layer), 4).where("kept").collect()}
    apply_retention(spark, layer, 4, "bronze", own=own)
    assert planned == {n for n in _files(layer) if n.endswith(".parquet")}
