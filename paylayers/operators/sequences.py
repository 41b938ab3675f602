"""Order-dependent operators per key: running totals, activity sessions, gap-filled series.

A window partitioned by the key alone sends all rows of a key to one task, and one card can
carry a large share of all payments. These operators instead split each key's timeline into
time chunks, do the ordered work per (key, chunk) in parallel, and stitch chunk boundaries with
a per-chunk summary that holds one row per (key, chunk). The results are exact; only the order
of floating-point additions differs from a single sequential pass.

The default chunk is one minute: the largest ordered unit of work is then one key's minute, and
the summary has about one row per active key-minute, so even a key holding a large share of all
rows spreads over many tasks while its summary stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylayers.functions.time import HOUR_US, MINUTE_US, floor_time

_UNBOUNDED_TO_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_TO_PREVIOUS = (Window.unboundedPreceding, -1)


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, chunk: str = "chunk") -> DataFrame:
    r = right.withColumnRenamed(key, "_rkey").withColumnRenamed(chunk, "_rchunk")
    cond = left[key].eqNullSafe(r["_rkey"]) & (left[chunk] == r["_rchunk"])
    return left.join(r, cond, "inner").drop("_rkey", "_rchunk")


def _add_nullable(a, b):
    """a + b where a NULL side counts as absent (NULL only when both are NULL)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def running_totals(
    rows: DataFrame,
    key: str = "card_id",
    time_col: str = "event_time",
    tiebreak: tuple[str, ...] = ("partition", "offset"),
    amount: str = "amount",
    chunk_us: int = MINUTE_US,
) -> DataFrame:
    """Per key, in (time, tiebreak) order: running_count (1-based position) and running_amount
    (sum of non-NULL amounts so far; NULL while there are none; NaN from the first NaN on)."""
    base = rows.withColumn("chunk", floor_time(time_col, chunk_us))
    order = [F.col(time_col)] + [F.col(c) for c in tiebreak]
    local = Window.partitionBy(key, "chunk").orderBy(*order)
    with_local = base.withColumn("local_count", F.row_number().over(local)).withColumn(
        "local_amount", F.sum(amount).over(local.rowsBetween(*_UNBOUNDED_TO_CURRENT))
    )
    summary = base.groupBy(key, "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("s")
    )
    across = Window.partitionBy(key).orderBy("chunk").rowsBetween(*_UNBOUNDED_TO_PREVIOUS)
    prior = summary.select(
        key, "chunk",
        F.coalesce(F.sum("n").over(across), F.lit(0)).alias("prior_count"),
        F.sum("s").over(across).alias("prior_amount"),
    )
    joined = _null_safe_join(with_local, prior, key)
    return joined.withColumn("running_count", (F.col("prior_count") + F.col("local_count")).cast("long")).withColumn(
        "running_amount", _add_nullable(F.col("prior_amount"), F.col("local_amount"))
    ).drop("chunk", "local_count", "local_amount", "prior_count", "prior_amount")


def activity_sessions(
    rows: DataFrame,
    key: str = "card_id",
    time_col: str = "event_time",
    gap_us: int = 10 * MINUTE_US,
    amount: str = "amount",
    chunk_us: int = MINUTE_US,
) -> DataFrame:
    """Split each key's rows into sessions: a new one starts when the time since the previous
    row is at least the gap. One row per session: key, session_start (first time),
    session_end (last time plus the gap), txn_count, sum_amount. Equal times share a session.

    Rows are first summed up per key and chunk, so a busy key contributes one row per chunk to the
    ordered step."""
    # Rows of one chunk have to be closer together than the gap, so that they share a session.
    chunk_us = min(chunk_us, gap_us)
    chunks = rows.where(F.col(time_col).isNotNull()).groupBy(key, floor_time(time_col, chunk_us).alias("chunk")).agg(
        F.min(F.unix_micros(time_col)).alias("first_us"),
        F.max(F.unix_micros(time_col)).alias("last_us"),
        F.count(F.lit(1)).alias("n"),
        F.sum(amount).alias("s"),
    )
    in_order = Window.partitionBy(key).orderBy("chunk")
    idle = F.col("first_us") - F.lag("last_us").over(in_order)
    sessions = chunks.withColumn("starts", F.when(idle < F.lit(gap_us), 0).otherwise(1)).withColumn(
        "session_no", F.sum("starts").over(in_order.rowsBetween(*_UNBOUNDED_TO_CURRENT))
    )
    return sessions.groupBy(key, "session_no").agg(
        F.timestamp_micros(F.min("first_us")).alias("session_start"),
        F.timestamp_micros(F.max("last_us") + F.lit(gap_us)).alias("session_end"),
        F.sum("n").alias("txn_count"),
        F.sum("s").alias("sum_amount"),
    ).drop("session_no")


def recoveries(rows: DataFrame, within_us: int = 30 * MINUTE_US) -> DataFrame:
    """Each DECLINED payment with the first APPROVED one of the same card and merchant that came
    strictly later, at most ``within_us`` after it; NULLs when there is none.

    The timeline is cut into chunks of that length and every approval also joins the chunk before
    its own, so the search for a decline never leaves its chunk and a busy pair of card and merchant
    spreads over many tasks.
    """
    t = F.unix_micros("event_time")
    chunk = F.floor(t / F.lit(within_us))
    approved = F.col("status") == "APPROVED"
    chunks = F.when(approved, F.array(chunk - 1, chunk)).otherwise(F.array(chunk))
    spread = rows.where(
        F.col("card_id").isNotNull() & F.col("merchant").isNotNull() & F.col("event_time").isNotNull()
        & F.col("status").isin("APPROVED", "DECLINED")
    ).withColumn("t", t).withColumn("chunk", F.explode(chunks))
    # Latest first, so that the strictly later rows of a decline are those before it.
    later = Window.partitionBy("card_id", "merchant", "chunk").orderBy(-F.col("t")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    first = F.min(F.when(approved, F.struct("t", "partition", "offset"))).over(later)
    found = spread.withColumn("first", first).where(F.col("status") == "DECLINED").withColumn(
        "first", F.when(F.col("first.t") - F.col("t") <= F.lit(within_us), F.col("first"))
    )
    return found.select(
        "partition", "offset", "card_id", "merchant", "currency", "amount", "event_time",
        F.col("first.partition").alias("approved_partition"),
        F.col("first.offset").alias("approved_offset"),
        ((F.col("first.t") - F.col("t")) / F.lit(1_000_000.0)).alias("wait_s"),
    )


def fill_minute_series(
    rollup: DataFrame,
    key: str = "card_id",
    start_col: str = "window_start",
    value_cols: tuple[str, ...] = ("txn_count", "sum_amount"),
    zero_cols: tuple[str, ...] = ("txn_count",),
) -> DataFrame:
    """One row per key and minute from the key's first to last window, gaps filled in.

    Counts in ``zero_cols`` become 0 for filled minutes, other values NULL. Minutes are generated
    per (key, hour) after a shuffle on that pair, so a long-lived key spreads over many tasks.
    """
    span = rollup.groupBy(key).agg(F.min(start_col).alias("lo"), F.max(start_col).alias("hi"))
    hours = span.select(
        key, "lo", "hi",
        F.explode(F.sequence(floor_time("lo", HOUR_US), floor_time("hi", HOUR_US), F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    ).repartition(key, "hour")
    minutes = hours.select(
        key,
        F.explode(
            F.sequence(
                F.greatest(F.col("hour"), F.col("lo")),
                F.least(F.col("hour") + F.expr("INTERVAL 59 MINUTES"), F.col("hi")),
                F.expr("INTERVAL 1 MINUTE"),
            )
        ).alias(start_col),
    )
    filled = minutes.join(rollup.select(key, start_col, *value_cols), [key, start_col], "left")
    return filled.select(
        key, start_col,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in zero_cols else F.col(c) for c in value_cols],
    )
