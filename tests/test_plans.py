"""Physical plan checks: built-in expressions only, one shuffle per rollup, pushdown and pruning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from paylayers.operators import layers as ops
from paylayers.operators.rollups import gold_rollup
from paylayers.plans import analytics, common, layers, medallion
from paylayers.schemas import BRONZE_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    medallion.json_payload_parse, medallion.required_field_validation, medallion.event_time_normalisation,
    medallion.silver_preview, medallion.unparseable_time_rows, analytics.gold_by_currency,
    analytics.sliding_window_rollup, analytics.session_window_per_card, analytics.running_card_totals,
    analytics.card_minute_series_filled, analytics.quarantine_reason_counts, analytics.amount_type_faults,
    analytics.schema_drift_fields, analytics.top_cards_by_hour, analytics.card_amount_outliers,
    layers.bronze_offset_gaps, layers.gold_from_silver_layer, layers.card_hourly_from_gold,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_plans(spark, small, query):
    plan = _plan(query(spark, small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_gold_rollup_shuffles_once(spark, small):
    plan = _plan(gold_rollup(common.silver(spark, small)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "HashAggregate" in plan and "partial_count" in plan


def test_topic_scan_reads_only_needed_columns(spark, small):
    df = gold_rollup(common.silver(spark, small))
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scan and "ReadSchema: struct<value:binary,timestamp:timestamp>" in scan[0] or \
        all("key:" not in s and "topic:" not in s for s in scan)


def test_replay_range_is_pushed_to_the_scan(spark, small):
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{small}/bronze_landed.parquet")
    _, silver_rows, _ = ops.replay_layers(bronze, "2024-03-03 19:00:00", "2024-03-03 20:00:00")
    scan = [line for line in _plan(silver_rows).splitlines() if "FileScan" in line]
    assert scan and "kafka_ts" in scan[0].split("PushedFilters:")[1]


def test_scans_are_spread_only_when_the_session_says_so(spark):
    from paylayers.sources.topic import SCAN_PARTITIONS, spread

    rows = spark.range(0, 1000, numPartitions=2)
    assert "RoundRobin" not in _plan(spread(rows))
    spark.conf.set(SCAN_PARTITIONS, "5")
    try:
        assert spread(rows).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(SCAN_PARTITIONS)


def test_sessions_need_two_shuffles(spark, small):
    from paylayers.plans.analytics import session_window_per_card

    assert _plan(session_window_per_card(spark, small)).count("Exchange hashpartitioning") == 2


def test_upsert_and_replay_read_bronze_once(spark, small):
    from paylayers.plans.layers import gold_restatement_audit

    scans = [line for line in _plan(gold_restatement_audit(spark, small)).splitlines() if "FileScan" in line]
    assert sum("bronze_landed" in line for line in scans) == 1
