"""Event-time rollups: tumbling and sliding windows per key, with count, sum, mean and max.

Rows without an event time are left out. A NULL key is its own group. Count includes rows with a
NULL amount; sum, mean and max use non-NULL amounts only, are NULL when there are none and NaN as
soon as one amount is NaN. The aggregation is partial (map side) then final, one shuffle on
(window, keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def amount_aggregates(amount: str = "amount") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(amount).alias("sum_amount"),
        F.avg(amount).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
    ]


def window_rollup(
    rows: DataFrame,
    keys: Sequence[str] = ("card_id",),
    duration: str = "1 minute",
    slide: str | None = None,
    time_col: str = "event_time",
    aggregates: Sequence[Column] | None = None,
) -> DataFrame:
    """Group rows by epoch-aligned event-time windows and keys.

    Output: keys, window_start, window_end, then the aggregates (count, sum, mean, max of amount
    by default). ``slide`` makes the windows overlap; each row then falls in duration/slide windows.
    """
    aggs = list(aggregates) if aggregates is not None else amount_aggregates()
    win = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    out = rows.where(F.col(time_col).isNotNull()).groupBy(win.alias("w"), *keys).agg(*aggs)
    agg_names = [c for c in out.columns if c not in ("w", *keys)]
    return out.select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *agg_names,
    )


def gold_rollup(silver_rows: DataFrame, keys: Sequence[str] = ("card_id",), duration: str = "1 minute") -> DataFrame:
    """Per-key minute rollup of silver: the gold layer."""
    return window_rollup(silver_rows, keys=keys, duration=duration)
