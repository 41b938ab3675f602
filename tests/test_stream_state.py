"""Open windows of a stopped stream, and alerts on cards that fall silent."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from paylayers.plans.common import parsed, silver
from paylayers.streaming import jobs

MINUTE = 60_000_000


def test_silences_equal_a_plain_scan_whatever_the_batches(spark, small):
    times, newest = defaultdict(set), 0
    for r in parsed(spark, small).select("card_id", "txn_id", "event_ts", F.unix_micros("kafka_ts").alias("t")).collect():
        newest = max(newest, r.t)
        if r.card_id is not None and r.txn_id is not None and r.event_ts is not None:
            times[r.card_id].add(r.t)
    expected = sorted(
        (card, t) for card, all_times in times.items() for t, after in zip(sorted(all_times), [*sorted(all_times)[1:], None])
        if t + 30 * MINUTE <= newest and (after is None or after > t + 30 * MINUTE)
    )
    for slices, stop_at in ((12, "03:00"), (30, "01:10")):
        found = jobs.silent_card_alerts(spark, small, slices, stop_at)
        assert sorted(map(tuple, found.select("card_id", F.unix_micros("last_ts")).collect())) == expected
        assert found.where(F.unix_micros("alert_ts") - F.unix_micros("last_ts") != 30 * MINUTE).count() == 0
