"""Card velocity features against a search through all earlier payments."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paylayers.operators.velocity import card_velocity
from paylayers.plans import analytics
from paylayers.plans.common import silver

MINUTE = 60_000_000
FIELDS = ["partition", "offset", "card_id", "merchant", "currency", "amount", "status"]


def searched(rows):
    """partition and offset -> features, found by looking at every earlier payment of the card."""
    cards = defaultdict(list)
    for r in rows:
        cards[r.card_id].append(r)
    features = {}
    for payments in cards.values():
        for r in payments:
            earlier = [e for e in payments if e.t < r.t]
            hour = [e for e in earlier if e.t >= r.t - 60 * MINUTE]
            amounts = [e.amount for e in hour if r.currency is not None and e.currency == r.currency
                       and e.amount is not None and math.isfinite(e.amount)]
            features[r.partition, r.offset] = (
                sum(e.t >= r.t - 10 * MINUTE for e in earlier),
                len(hour),
                sum(e.status == "DECLINED" for e in hour),
                len({e.merchant for e in hour} - {None}),
                math.fsum(amounts) if amounts else None,
                (r.t - max(e.t for e in earlier)) / 1e6 if earlier else None,
            )
    return features


def assert_features(result, rows):
    expected = searched(rows.where("card_id is not null and event_time is not null")
                        .select(*FIELDS, F.unix_micros("event_time").alias("t")).collect())
    found = result.drop("card_id", "event_time").collect()
    assert len(found) == len(expected)
    for r in found:
        *counts, amount, wait = expected[r.partition, r.offset]
        assert list(r[2:6]) == counts and r.since_last_s == wait
        assert (r.amount_1h is None) == (amount is None)
        assert amount is None or math.isclose(r.amount_1h, amount, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_features_match_a_search(spark, request, tables):
    tables = request.getfixturevalue(tables)
    assert_features(analytics.card_velocity_features(spark, tables), silver(spark, tables))


def test_limits_ties_and_odd_values(spark):
    # Made-up payments: ties, exact limits of ten and sixty minutes, a huge amount, and missing values.
    seconds = [0, 0, 0.000001, 59.999999, 60, 600, 600.000001, 3540, 3599.999999, 3600, 3600.000001, 7200, 7200, 7260, 90_000]
    rows = [
        (0, i, card, 1e9 + s, ["m", "n", None][i % 3], ["EUR", "USD", None, "EUR"][i % 4],
         [1e18, 5.25, None, float("nan"), -2.5, float("inf"), 0.5][i % 7], ["DECLINED", "APPROVED", None][(i // 2) % 3])
        for i, (card, s) in enumerate((c, s) for c in ("a", "", "b") for s in seconds)
    ]
    rows += [(1, 0, None, 1e9, "m", "EUR", 1.0, "DECLINED"), (1, 1, "a", None, "m", "EUR", 1.0, "DECLINED")]
    table = spark.createDataFrame(
        rows, "partition int, offset long, card_id string, s double, merchant string, currency string, amount double, status string"
    ).withColumn("event_time", F.timestamp_micros(F.round(F.col("s") * 1_000_000).cast("long")))
    assert_features(card_velocity(table), table)
    assert card_velocity(table.limit(0)).count() == 0
