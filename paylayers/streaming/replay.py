"""Offline topic replay: a stored topic laid out as ordered files so a file stream replays it.

Slice k of broker time (``slice`` long, counted from ``origin``) becomes the files below
``<root>/slice=<k>/part=<j>/``, with modification times in slice order. A file stream with
``maxFilesPerTrigger`` equal to the files of one slice then reads slice k as micro-batch k.
Parts without messages get an empty file so batch ids stay aligned with slices.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylayers.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from paylayers.session import HadoopFS

# Row groups of this size let several tasks share the reading and parsing of one staged file.
ROW_GROUP_BYTES = 2 << 20
DEFAULT_ORIGIN = "2024-03-04 00:00:00"


def _origin_us(origin: str | datetime) -> int:
    if isinstance(origin, str):
        origin = datetime.fromisoformat(origin)
    if origin.tzinfo is None:
        origin = origin.replace(tzinfo=timezone.utc)
    return int(origin.timestamp() * 1_000_000)


def slice_index(ts_col: str, origin: str | datetime, slice_seconds: int) -> F.Column:
    us = F.unix_micros(F.col(ts_col)) - F.lit(_origin_us(origin))
    return F.floor(us / F.lit(slice_seconds * 1_000_000)).cast("long")


def stage_topic_slices(
    envelope: DataFrame,
    root: str,
    origin: str | datetime = DEFAULT_ORIGIN,
    slice_seconds: int = 300,
    slices: tuple[int, int] | None = None,
    files_per_slice: int = 1,
) -> list[int]:
    """Write envelope rows as ``files_per_slice`` files per broker-time slice below ``root``;
    returns slice ids.

    ``slices`` limits the staging to slices lo..hi inclusive, so a replay can be extended later
    with newer slices. Files are stamped in slice order, after this call began and before it returns.
    """
    spark = envelope.sparkSession
    began = int(time.time() * 1000)
    staged = envelope.select(*ENVELOPE_COLUMNS).withColumn("slice", slice_index("timestamp", origin, slice_seconds))
    if slices is None:
        bounds = staged.agg(F.min("slice").alias("lo"), F.max("slice").alias("hi")).first()
        slices = bounds["lo"], bounds["hi"]
        if bounds["lo"] is None:
            return []
    else:
        staged = staged.where(F.col("slice").between(*slices))
    part = F.pmod("offset", F.lit(files_per_slice)).cast("int")
    staged.withColumn("part", part).repartition("slice", "part").write.mode("append").option(
        "parquet.block.size", ROW_GROUP_BYTES
    ).partitionBy("slice", "part").parquet(root)
    fs = HadoopFS(spark, root)
    empty_dir = f"{root.rstrip('/')}/_empty/{slices[0]}"
    spark.createDataFrame([], ENVELOPE_SCHEMA).coalesce(1).write.parquet(empty_dir)
    [empty] = fs.names_like(empty_dir, "part-*.parquet")
    ids = list(range(slices[0], slices[1] + 1))
    stamp = began
    for k in ids:
        for j in range(files_per_slice):
            folder = f"{root.rstrip('/')}/slice={k}/part={j}"
            files = fs.names_like(folder, "part-*.parquet")
            if not files:
                files = [f"{folder}/part-empty.parquet"]
                fs.copy(empty, files[0])
            for p in files:
                stamp += 1
                fs.set_mtime(p, stamp)
    time.sleep(max(0.0, stamp / 1000 - time.time()))
    return ids
