"""Comparing, repairing and erasing in stored layers that hold the same messages.

A message is a distinct pair of broker time and exact text. Texts are compared by their SHA-256
digest, so shuffles carry 32 bytes instead of the text; NULL texts are equal to each other.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylayers.functions.payload import content_digest, parse_payload
from paylayers.functions.time import MINUTE_US, floor_time
from paylayers.operators import records
from paylayers.schemas import SILVER_COLUMNS

MESSAGE = ["_time", "_digest"]


def _with_message(rows: DataFrame, text: str, time: str) -> DataFrame:
    digest = F.coalesce(content_digest(text), F.lit(b""))
    return rows.withColumn("_time", F.col(time)).withColumn("_digest", digest)


def reconcile(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per UTC minute of broker time: messages each layer holds, ``lost`` (bronze messages in neither
    of the others) and ``extra`` (messages of the others that bronze lacks). Copies count once."""
    layers = {
        "bronze": _with_message(bronze, "value", "kafka_ts"),
        "silver": _with_message(silver, "json_str", "kafka_ts"),
        "quarantine": _with_message(quarantine, "bad_json", "bad_ingest_ts"),
    }
    held = None
    for layer, rows in layers.items():
        flags = [F.lit(name == layer).alias(name) for name in layers]
        part = rows.select(*MESSAGE, *flags)
        held = part if held is None else held.unionByName(part)
    messages = held.groupBy(*MESSAGE).agg(*[F.max(name).alias(name) for name in layers])
    below = F.col("silver") | F.col("quarantine")
    return messages.groupBy(floor_time("_time", MINUTE_US).alias("minute_start")).agg(
        *[F.count_if(F.col(name)).alias(name) for name in layers],
        F.count_if(F.col("bronze") & ~below).alias("lost"),
        F.count_if(~F.col("bronze") & below).alias("extra"),
    )


def repair_layers(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, folder: str) -> None:
    """Write ``silver`` and ``quarantine`` below a new folder: every message they hold, once, and
    every bronze message they lack. The given layers stay as they are, so readers can move to the
    new ones when both are complete.

    Only bronze messages that silver lacks are parsed. Those that pass validation join silver, the
    others the quarantine unless it holds them already.
    """
    silver_once = _with_message(silver, "json_str", "kafka_ts").dropDuplicates(MESSAGE)
    quarantine_once = _with_message(quarantine, "bad_json", "bad_ingest_ts").dropDuplicates(MESSAGE)
    missing = (
        _with_message(bronze, "value", "kafka_ts").dropDuplicates(MESSAGE)
        .join(silver_once.select(*MESSAGE), MESSAGE, "left_anti")
    )
    parsed = records.parse_messages(missing, text_col="value")
    added = records.silver(records.valid_rows(parsed), with_ids=False)
    silver_once.select(*SILVER_COLUMNS).unionByName(added).write.parquet(f"{folder}/silver")
    rejected = _with_message(records.quarantine(parsed, with_ids=False), "bad_json", "bad_ingest_ts")
    new = rejected.join(quarantine_once.select(*MESSAGE), MESSAGE, "left_anti")
    quarantine_once.unionByName(new).drop(*MESSAGE).write.parquet(f"{folder}/quarantine")


def without_users(rows: DataFrame, text: str, user_ids: Sequence[str]) -> DataFrame:
    """Rows of a layer that don't concern any of the given users, all columns unchanged.

    A row concerns a user when its user id (the layer's column, or else parsed from the text) equals
    the id, or when the text contains the id as a whole word, so broken messages count as well.
    """
    ids = list(user_ids)
    if not ids:
        return rows
    user = F.col("user_id") if "user_id" in rows.columns else parse_payload(text)["user_id"]
    word = "(?<![A-Za-z0-9_])(?:" + "|".join(re.escape(i) for i in ids) + ")(?![A-Za-z0-9_])"
    concerns = F.coalesce(user.isin(ids), F.lit(False)) | F.coalesce(F.col(text).rlike(word), F.lit(False))
    return rows.where(~concerns)
