"""Batch-stamped publishing of micro-batches into flat layer folders, with retention.

A batch is written by Spark into a staging folder below the layer (a committed write), then its
data files are renamed into the layer as ``<prefix>_<UTC yyyyMMdd_HHmmss>_<batch id>.<ext>``
(``..._<batch id>_<part>.<ext>`` when a batch is written as several files). Files of an earlier
attempt of the same batch id are set aside below ``_superseded_<prefix>`` after the new ones are in
place, so a retried batch replaces its own output. A failed rename raises, which fails the batch
before it is committed. Readers of the layer never see folders whose names start with ``_``.

Nothing here deletes files of another run: retention removes only batches that the running job
published itself.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from paylayers.session import HadoopFS
from paylayers.sinks.csv_options import CSV_WRITE_OPTIONS, mark_null_lookalikes

FORMATS = ("parquet", "csv")
STAGING_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# <prefix>_<yyyyMMdd>_<HHmmss>_<batch>.<ext>, the name of a batch published as one file.
PUBLISHED_NAME = r"^(.+)_(\d{8})_(\d{6})_(\d+)\.([A-Za-z0-9]+)$"
# The same with an optional _<part> before the extension, for batches written as several files.
PUBLISHED_PART_NAME = r"^(.+)_(\d{8})_(\d{6})_(\d+)(?:_(\d+))?\.([A-Za-z0-9]+)$"


def batch_file_name(prefix: str, batch_id: int, ext: str, stamp: datetime | None = None, part: int | None = None) -> str:
    stamp = stamp or datetime.now(timezone.utc)
    base = f"{prefix}_{stamp.strftime('%Y%m%d_%H%M%S')}_{int(batch_id)}"
    return f"{base}_{part}.{ext}" if part is not None else f"{base}.{ext}"


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def parse_batch_id(name: str) -> int | None:
    m = re.match(PUBLISHED_PART_NAME, name)
    return int(m.group(4)) if m else None


def write_batch(
    batch: DataFrame,
    staging_dir: str,
    fmt: str = "parquet",
    files: int | None = 1,
    csv_options: dict | None = None,
    cached: bool = False,
) -> None:
    """Committed write of one batch into ``staging_dir`` as ``files`` files (None: one per partition).

    ``repartition`` (not ``coalesce``) keeps the work upstream of the write parallel. When the
    batch is a cheap projection of data already in the cache (``cached``), ``coalesce`` skips the
    shuffle.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    if fmt == "csv":
        batch = mark_null_lookalikes(batch)
    if files is None:
        shaped = batch
    else:
        shaped = batch.coalesce(files) if cached else batch.repartition(files)
    # The staging folder is private to this attempt and its files are renamed into the layer
    # afterwards, so tasks may commit straight into it and no success marker is needed.
    writer = shaped.write.mode("append").options(**STAGING_WRITE_OPTIONS)
    if fmt == "csv":
        opts = dict(CSV_WRITE_OPTIONS)
        opts.update(csv_options or {})
        writer.options(**opts).csv(staging_dir)
    else:
        writer.parquet(staging_dir)


def _data_files(fs: HadoopFS, folder: str, ext: str) -> list[str]:
    return sorted(
        p for p, is_dir, _, _ in fs.list(folder)
        if not is_dir and p.rsplit("/", 1)[-1].startswith("part-") and p.endswith(ext)
    )


def _write_empty(spark: SparkSession, schema: T.StructType, staging_dir: str, fmt: str, csv_options: dict | None) -> None:
    write_batch(spark.createDataFrame([], schema), staging_dir, fmt, 1, csv_options)


def publish_batch(
    batch: DataFrame,
    batch_id: int,
    layer_dir: str,
    prefix: str,
    fmt: str = "parquet",
    files: int | None = 1,
    csv_options: dict | None = None,
    skip_empty: bool = False,
    stamp: datetime | None = None,
    cached: bool = False,
    may_repeat: bool = True,
) -> list[str]:
    """Stage, then publish one batch into ``layer_dir``; returns the published file paths.

    An empty batch still publishes one file (a header-only CSV or a Parquet file without rows)
    unless ``skip_empty`` is set. ``may_repeat=False`` says that this batch id was never published
    before, so the layer isn't searched for files of an earlier attempt.
    """
    spark = batch.sparkSession
    ext = "csv" if fmt == "csv" else "parquet"
    fs = HadoopFS(spark, layer_dir)
    layer_dir = layer_dir.rstrip("/")
    if skip_empty and batch.isEmpty():
        return []
    attempt = f"{int(batch_id)}-{uuid.uuid4().hex[:12]}"
    staging = f"{layer_dir}/_staging_{prefix}/{attempt}"
    write_batch(batch, staging, fmt, files, csv_options, cached=cached)
    staged = _data_files(fs, staging, "." + ext)
    if not staged:
        _write_empty(spark, batch.schema, staging, fmt, csv_options)
        staged = _data_files(fs, staging, "." + ext)
    fs.mkdirs(layer_dir)
    stamp = stamp or datetime.now(timezone.utc)
    same_id = fs.names_like(layer_dir, f"{prefix}_*_{int(batch_id)}{{.,_}}*") if may_repeat else []
    earlier = [p for p in same_id if parse_batch_id(_name(p)) == int(batch_id)]
    aside = f"{layer_dir}/_superseded_{prefix}/{attempt}"
    if earlier:
        fs.mkdirs(aside)
    names = [batch_file_name(prefix, batch_id, ext, stamp, part=i if len(staged) > 1 else None) for i in range(len(staged))]
    # An attempt within the same second has the same names, so it makes room first.
    for old in earlier:
        if _name(old) in names:
            fs.rename(old, f"{aside}/{_name(old)}")
    published = []
    for src, name in zip(staged, names):
        fs.rename(src, f"{layer_dir}/{name}")
        published.append(f"{layer_dir}/{name}")
    for old in earlier:
        if _name(old) not in names:
            fs.rename(old, f"{aside}/{_name(old)}")
    fs.delete(staging, True)
    return published


def write_batches(rows: DataFrame, layer_dir: str, batch_column: str, fmt: str = "csv") -> None:
    """Write many batches at once, each as one file below ``<layer_dir>/<batch_column>=<value>/``.

    Batches are spread over tasks by their value, so a backfill of many batches runs in parallel
    while every batch still ends up in a single file.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    if fmt == "csv":
        rows = mark_null_lookalikes(rows)
    writer = rows.repartition(batch_column).write.partitionBy(batch_column)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(layer_dir)
    else:
        writer.parquet(layer_dir)


def retention_plan(listing: DataFrame, keep: int) -> DataFrame:
    """Which files of each folder to keep: the ``keep`` newest by modification time.

    ``listing`` has path, modified_at and is_dir. Directories are ignored. Output: path, folder
    (the path up to its last '/'), kept. Ties on modified_at are broken by path so exactly
    ``keep`` files stay.
    """
    if keep is None or int(keep) < 1:
        raise ValueError("keep must be at least 1")
    files = listing.where(~F.col("is_dir")).withColumn(
        "folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    )
    order = Window.partitionBy("folder").orderBy(F.col("modified_at").desc(), F.col("path").desc())
    return files.select(
        "path", "folder", (F.row_number().over(order) <= F.lit(int(keep))).alias("kept")
    )


def listing_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The entries directly below a folder as (path, modified_at, length, is_dir)."""
    fs = HadoopFS(spark, folder)
    rows = [
        (p, datetime.fromtimestamp(mtime / 1000.0, tz=timezone.utc), length, is_dir)
        for p, is_dir, mtime, length in fs.list(folder)
    ]
    schema = "path string, modified_at timestamp, length bigint, is_dir boolean"
    return spark.createDataFrame(rows, schema)


def apply_retention(
    spark: SparkSession, folder: str, keep: int | None, prefix: str | None = None, *, own: set[str]
) -> list[str]:
    """Delete this run's files of all but the ``keep`` newest batches of a layer folder.

    ``own`` holds the paths that ``publish_batch`` returned in this run; deleted ones are taken out.
    Files of other runs and directories stay; ``retention_plan`` lists them for whoever owns them.
    A batch is kept or deleted whole, however many files it has. Only files named by the publishing
    pattern (and ``prefix``, when given) count as batches. Returns the deleted paths; ``keep=None``
    keeps all.
    """
    if keep is None:
        return []
    if int(keep) < 1:
        raise ValueError("keep must be at least 1")
    fs = HadoopFS(spark, folder)
    newest: dict[int, tuple[int, str]] = {}
    for path, is_dir, mtime, _ in fs.list(folder):
        batch_id = parse_batch_id(_name(path))
        if not is_dir and batch_id is not None and (not prefix or _name(path).startswith(prefix + "_")):
            newest[batch_id] = max(newest.get(batch_id, (0, "")), (mtime, path))
    kept = set(sorted(newest, key=newest.__getitem__, reverse=True)[: int(keep)])
    doomed = [p for p in sorted(own) if parse_batch_id(_name(p)) not in kept]
    for path in doomed:
        fs.delete(path, False)
        own.discard(path)
    return doomed
