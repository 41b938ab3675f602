"""Messages missing from silver and quarantine, against a direct comparison of the stored layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylayers.plans.common import table_path
from paylayers.streaming import jobs

WAIT = 10 * 60_000_000


def missing(spark, tables_dir):
    """Identity, time and text of each overdue message, in order."""

    def rows(name, *columns):
        time, *others = columns
        return [tuple(r) for r in spark.read.parquet(table_path(tables_dir, name)).select(F.unix_micros(time), *others).collect()]

    landed = set(rows("bronze_landed", "kafka_ts", "value", "topic", "partition", "offset"))
    routed = set(rows("silver_evening", "kafka_ts", "json_str") + rows("quarantine_evening", "bad_ingest_ts", "bad_json"))
    overdue = min(max(r[0] for r in landed), max(r[0] for r in routed)) - WAIT
    return sorted((r[2], r[3], r[4], r[0], str(r[1])) for r in landed if r[:2] not in routed and r[0] < overdue)


@pytest.mark.parametrize("tables,per_batch,stop_after", [("small", (12, 12), 0.5), ("small", (30, 7), 0.2), ("odd", (8, 24), 0.8)])
def test_reports_don_t_depend_on_batches_restarts_or_speed(spark, request, tables, per_batch, stop_after):
    tables = request.getfixturevalue(tables)
    found = jobs.stream_unlanded_messages(spark, tables, per_batch, stop_after)
    found = found.select("topic", "partition", "offset", F.unix_micros("kafka_ts"), "value").collect()
    expected = missing(spark, tables)
    assert expected
    assert sorted((*r[:4], str(r[4])) for r in found) == expected
