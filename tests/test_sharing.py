"""Copies of silver that name no user and no card."""

from __future__ import annotations

from collections import Counter

import pytest

from paylayers.operators.sharing import SHARED_COLUMNS, shared_copy
from paylayers.plans import layers
from paylayers.plans.common import table_path

SECRET = b"made up for this test"


def test_tokens_follow_ids(spark, odd):
    stored = spark.read.parquet(table_path(odd, "silver_landed")).coalesce(1)
    ids = stored.select("user_id", "card_id").collect()
    copies = [shared_copy(stored, s).select("user_token", "card_token").collect() for s in (SECRET, SECRET, SECRET + b"2")]
    assert copies[0] == copies[1]
    for i in (0, 1):
        pairs = {(a[i], b[i]) for a, b in zip(ids, copies[0], strict=True)}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) > 10
        assert all((a is None) == (b is None) for a, b in pairs)
        assert not {r[i] for r in copies[0]} & {r[i] for r in copies[2]} - {None}
    with pytest.raises(ValueError):
        shared_copy(stored, b"short")


def test_unusual_ids(spark):
    rows = [("", "a"), (None, "a"), ("a", ""), ("A", " a"), ("a", None), ("é", "a")]
    empty = [f"cast(null as string) as {c}" for c in SHARED_COLUMNS]
    found = shared_copy(spark.createDataFrame(rows, "user_id string, card_id string").selectExpr("*", *empty), SECRET).collect()
    assert len({r.user_token for r in found}) == 5 and len({r.card_token for r in found}) == 4
    assert not {r.user_token for r in found} & {r.card_token for r in found} - {None}


def test_shared_layer(spark, odd):
    stored = spark.read.parquet(table_path(odd, "silver_landed"))
    copy = layers.silver_shared_copy(spark, odd, SECRET)
    assert copy.columns == ["user_token", "card_token", *SHARED_COLUMNS]
    plain = [Counter(str(tuple(r)) for r in df.select(*SHARED_COLUMNS).collect()) for df in (stored, copy)]
    assert plain[0] == plain[1]
