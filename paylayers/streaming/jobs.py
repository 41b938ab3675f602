"""Streaming runs of the medallion job over a stored topic replayed in broker-time slices.

Each function takes a session and the folder holding the stored tables, replays the topic as a
file stream (slice k is micro-batch k), runs real Structured Streaming queries to completion
with an ``availableNow`` trigger, and returns what the layers then hold.
"""

from __future__ import annotations

import math
import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.config import LAYER_FORMAT, JobConfig
from paylayers.functions.time import MINUTE_US, floor_time
from paylayers.operators import records
from paylayers.operators.rollups import gold_rollup
from paylayers.plans.common import silver as batch_silver
from paylayers.plans.common import table_path, topic
from paylayers.schemas import BRONZE_SCHEMA, ENVELOPE_SCHEMA, LAYER_SCHEMAS, QUARANTINE_SCHEMA, SILVER_SCHEMA
from paylayers.session import HadoopFS, work_dir
from paylayers.sinks.publish import PUBLISHED_PART_NAME, publish_batch
from paylayers.sources.layers import read_layer
from paylayers.sources.topic import first_start, read_envelope_file_stream
from paylayers.streaming.alerts import decline_alerts, silence_alerts
from paylayers.streaming.pipeline import (
    RepeatCheck,
    StreamTrigger,
    run_medallion,
    start_gold_query,
    start_stateful,
    start_stateless_query,
)
from paylayers.streaming.replay import DEFAULT_ORIGIN, slice_index, stage_topic_slices
from paylayers.streaming.state import open_windows
from paylayers.streaming.unlanded import unlanded_messages

AVAILABLE_NOW = StreamTrigger(available_now=True)
SLICE_SECONDS = 300
FILES_PER_SLICE = 2
# Messages that a task parses in about the time it takes to start.
ROWS_PER_SLICE_FILE = 2_000
ROWS_PER_FILE = 100_000
# A range of this many capped files is sorted by one task; only the last file of a range isn't full.
FILES_PER_RANGE = 20


def files_for_slices(envelope: DataFrame, origin: str = DEFAULT_ORIGIN, slice_seconds: int = SLICE_SECONDS) -> int:
    """Files per slice with which all cores share the parsing of the largest slice."""
    slices = envelope.groupBy(slice_index("timestamp", origin, slice_seconds).alias("slice")).count()
    largest = slices.agg(F.max("count")).first()[0] or 0
    cores = envelope.sparkSession.sparkContext.defaultParallelism
    return max(FILES_PER_SLICE, min(cores, math.ceil(largest / ROWS_PER_SLICE_FILE)))


class Replay:
    """A stored topic staged for replay, plus the folders of one streaming run."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, slices: tuple[int, int] | None = None,
                 origin: str = DEFAULT_ORIGIN, slice_seconds: int = SLICE_SECONDS,
                 files_per_slice: int | None = None):
        self.spark = spark
        self.root = work_dir(spark, job)
        self.source_dir = f"{self.root}/source"
        self.origin = origin
        self.slice_seconds = slice_seconds
        self.envelope = topic(spark, tables_dir)
        self.files_per_slice = files_per_slice or files_for_slices(self.envelope, origin, slice_seconds)
        self.slices = []
        self.extend(slices)
        self.config = JobConfig(output_path=f"{self.root}/layers", checkpoint_dir=f"{self.root}/checkpoints",
                                max_files_per_sink=None, rows_per_file=ROWS_PER_FILE)

    def extend(self, slices: tuple[int, int] | None) -> None:
        """Stage more slices; a running or restarted query picks them up as new batches."""
        self.slices += stage_topic_slices(self.envelope, self.source_dir, self.origin, self.slice_seconds, slices,
                                          self.files_per_slice)

    def stream(self, slices_per_batch: int = 1, after: datetime | None = None) -> DataFrame:
        return read_envelope_file_stream(self.spark, self.source_dir, slices_per_batch * self.files_per_slice,
                                         after=after)

    def layer(self, name: str) -> DataFrame:
        schema = LAYER_SCHEMAS.get(name)
        path = self.config.layer_path(name) if name in LAYER_SCHEMAS else f"{self.config.output_path}/{name}"
        if name in ("silver", "quarantine") and self.config.layer_ids:
            return self.spark.read.parquet(path)
        if schema is None:
            return self.spark.read.parquet(path)
        return read_layer(self.spark, path, schema, fmt=LAYER_FORMAT.get(name, "parquet"))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def rows_per_batch(df: DataFrame, column: str = "rows") -> DataFrame:
    """Rows of a published layer per batch id, read from each row's file name."""
    files = df.select(F.input_file_name().alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    name = F.regexp_extract("file", r"([^/]*)$", 1)
    # Read once per file: a join on the batch id would otherwise filter every row by its file's name.
    named = records.once(files, F.regexp_extract(name, PUBLISHED_PART_NAME, 4).cast("long").alias("batch_id"))
    return named.groupBy("batch_id").agg(F.sum("rows").alias(column))


def files_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Data files of a published layer per batch id."""
    fs = HadoopFS(spark, folder)
    ids = []
    for p, is_dir, _, _ in fs.list(folder):
        m = re.match(PUBLISHED_PART_NAME, p.rsplit("/", 1)[-1])
        if not is_dir and m:
            ids.append((int(m.group(4)),))
    return spark.createDataFrame(ids, "batch_id long").groupBy("batch_id").agg(F.count(F.lit(1)).alias("files"))


def stream_gold_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold emitted by the watermarked streaming aggregate over the whole replayed topic."""
    run = Replay(spark, tables_dir, "stream_gold_watermarked")
    _await(start_gold_query(run.stream(), run.config, AVAILABLE_NOW))
    return run.layer("gold")


def open_gold_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that streaming gold has counted but not yet published when it stops."""
    run = Replay(spark, tables_dir, "open_gold_windows")
    _await(start_gold_query(run.stream(), run.config, AVAILABLE_NOW))
    return open_windows(spark, run.config)


def _late_capture_run(spark: SparkSession, tables_dir: str, job: str) -> Replay:
    run = Replay(spark, tables_dir, job)
    _await(start_stateless_query(run.stream(), run.config, AVAILABLE_NOW, capture_late=True, layers=()))
    return run


def stream_late_row_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver row the watermarked gold stream drops as late, written to its own layer."""
    run = _late_capture_run(spark, tables_dir, "stream_late_row_capture")
    return run.layer("late").select("partition", "offset", "card_id", "event_time", "amount", "batch_id")


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and window: rows the gold stream dropped as late, beside the batch count."""
    run = _late_capture_run(spark, tables_dir, "stream_late_rows")
    late = run.layer("late").groupBy("card_id", floor_time("event_time", MINUTE_US).alias("window_start")).agg(
        F.count(F.lit(1)).alias("late_rows")
    )
    batch = gold_rollup(batch_silver(spark, tables_dir)).select(
        F.col("card_id").alias("_c"), F.col("window_start").alias("_w"), F.col("txn_count").alias("batch_count")
    )
    cond = late["card_id"].eqNullSafe(batch["_c"]) & (late["window_start"] == batch["_w"])
    return late.join(batch, cond, "left").select("card_id", "window_start", "late_rows", "batch_count")


def last_slice_before(stop_at: str, slice_seconds: int = SLICE_SECONDS, origin: str = DEFAULT_ORIGIN) -> int:
    """Index of the slice that ends at ``stop_at`` (HH:MM, UTC) on the origin's day."""
    start = datetime.fromisoformat(origin).replace(tzinfo=timezone.utc)
    end = datetime.fromisoformat(f"{start.date().isoformat()} {stop_at}:00").replace(tzinfo=timezone.utc)
    return int((end - start).total_seconds() // slice_seconds) - 1


def _slice_bounds(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    probe = topic(spark, tables_dir).select(slice_index("timestamp", DEFAULT_ORIGIN, SLICE_SECONDS).alias("s"))
    lo, hi = probe.agg(F.min("s"), F.max("s")).first()
    return lo, hi


def stream_resume_after_stop(spark: SparkSession, tables_dir: str, stop_at: str = "03:00") -> DataFrame:
    """Stateless layers stopped after the slice ending at ``stop_at``, the last batch before the
    stop retried, then restarted from the checkpoint and run to the end; the silver layer."""
    lo, hi = _slice_bounds(spark, tables_dir)
    stop = last_slice_before(stop_at)
    run = Replay(spark, tables_dir, "stream_resume_after_stop", slices=(lo, min(stop, hi)))
    first = start_stateless_query(run.stream(), run.config, AVAILABLE_NOW)
    _await(first)
    # A batch whose output was published but whose commit was not recorded is run again on
    # restart: drop the last commit entry this run wrote to exercise that path.
    chk = f"{run.config.checkpoint_root}/stateless_layers"
    fs = HadoopFS(spark, chk)
    last = first.lastProgress["batchId"] if first.lastProgress else None
    if last is not None and fs.exists(f"{chk}/commits/{last}"):
        fs.delete(f"{chk}/commits/{last}", False)
    if stop < hi:
        run.extend((stop + 1, hi))
    _await(start_stateless_query(run.stream(), run.config, AVAILABLE_NOW))
    return run.layer("silver").select("partition", "offset", "txn_id", "card_id", "amount", "event_time", "json_str")


def stream_gold_resume(spark: SparkSession, tables_dir: str, stop_at: str = "03:00") -> DataFrame:
    """Watermarked gold stopped after the slice ending at ``stop_at`` and resumed from its
    checkpoint to the end; the gold layer."""
    lo, hi = _slice_bounds(spark, tables_dir)
    stop = last_slice_before(stop_at)
    run = Replay(spark, tables_dir, "stream_gold_resume", slices=(lo, min(stop, hi)))
    _await(start_gold_query(run.stream(), run.config, AVAILABLE_NOW))
    if stop < hi:
        run.extend((stop + 1, hi))
    _await(start_gold_query(run.stream(), run.config, AVAILABLE_NOW))
    return run.layer("gold")


def stage_capped(envelope: DataFrame, folder: str, cap: int) -> None:
    """Lay a topic out as files of at most ``cap`` records in broker-time order."""
    ranges = max(1, math.ceil(envelope.count() / cap / FILES_PER_RANGE))
    (envelope.repartitionByRange(ranges, "timestamp", "partition", "offset")
     .sortWithinPartitions("timestamp", "partition", "offset")
     .write.option("maxRecordsPerFile", cap).parquet(folder))


def stream_admission_cap(spark: SparkSession, tables_dir: str, cap: int = 5000) -> DataFrame:
    """Rows per micro-batch when the topic is streamed with at most ``cap`` records a batch.

    The stored topic is laid out as files of at most ``cap`` records in broker-time order and
    admitted one file per trigger (the file-source form of ``maxOffsetsPerTrigger``).
    """
    root = work_dir(spark, "stream_admission_cap")
    stage_capped(topic(spark, tables_dir), f"{root}/source", cap)
    config = JobConfig(output_path=f"{root}/layers", checkpoint_dir=f"{root}/checkpoints", max_files_per_sink=None)
    stream = read_envelope_file_stream(spark, f"{root}/source", max_files_per_trigger=1)
    _await(start_stateless_query(stream, config, AVAILABLE_NOW, layers=("bronze",)))
    bronze = read_layer(spark, config.layer_path("bronze"), "bronze")
    return rows_per_batch(bronze)


def topic_stream_scan(
    spark: SparkSession,
    tables_dir: str,
    starting: str = "earliest",
    max_records: int | None = None,
    slices_per_batch: int = 12,
) -> DataFrame:
    """Every envelope row of the replayed topic, read once from a start position.

    With ``starting="latest"`` the rows present at the start aren't returned. A micro-batch holds
    at most ``max_records`` messages; without that cap it admits ``slices_per_batch`` five-minute
    slices (one broker-hour by default).
    """
    root = work_dir(spark, "topic_stream_scan")
    source, checkpoints, folder = f"{root}/source", f"{root}/checkpoints", f"{root}/topic_copy"
    if max_records:
        stage_capped(topic(spark, tables_dir), source, max_records)
    else:
        stage_topic_slices(topic(spark, tables_dir), source)
    after = first_start(spark, checkpoints, starting)
    stream = read_envelope_file_stream(spark, source, 1 if max_records else slices_per_batch, after=after)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, folder, "topic", files=None)

    q = (stream.writeStream.queryName("topic_scan")
         .option("checkpointLocation", f"{checkpoints}/topic_scan").foreachBatch(write))
    _await(AVAILABLE_NOW.apply(q).start())
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(folder)


def stream_start_latest(
    spark: SparkSession, tables_dir: str, start_at: str = "03:00", stop_at: str = "04:00", slices_per_batch: int = 12
) -> DataFrame:
    """The bronze layer of a job first started at the newest messages at ``start_at``, stopped at
    ``stop_at`` and restarted later: nothing older than the start, and nothing lost by the stop."""
    lo, hi = _slice_bounds(spark, tables_dir)
    start, stop = last_slice_before(start_at), last_slice_before(stop_at)
    run = Replay(spark, tables_dir, "stream_start_latest", slices=(min(lo, start), start))
    for arriving in (None, (start + 1, stop), (stop + 1, hi)):
        if arriving is not None and arriving[0] <= arriving[1]:
            run.extend(arriving)
        after = first_start(spark, run.config.checkpoint_root, "latest")
        run_medallion(lambda: run.stream(slices_per_batch, after), run.config, AVAILABLE_NOW)
    return run.layer("bronze")


def stream_medallion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per layer after the whole streaming job consumed the topic (retention off), then
    ran again over the same checkpoints, which must add nothing."""
    run = Replay(spark, tables_dir, "stream_medallion")
    run_medallion(run.stream, run.config, AVAILABLE_NOW)
    run_medallion(run.stream, run.config, AVAILABLE_NOW)
    counts = [
        run.layer(name).select(F.lit(name).alias("layer"))
        for name in ("bronze", "quarantine", "silver", "raw_csv", "gold")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("layer").agg(F.count(F.lit(1)).alias("rows"))


def stream_layer_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each stateless layer holds per micro-batch, all four written from one read."""
    run = Replay(spark, tables_dir, "stream_layer_consistency")
    _await(start_stateless_query(run.stream(), run.config, AVAILABLE_NOW))
    counts = [rows_per_batch(run.layer(name), name) for name in ("bronze", "silver", "quarantine", "raw_csv")]
    ids = spark.createDataFrame([(i,) for i in range(len(run.slices))], "batch_id long")
    out = ids
    for c in counts:
        out = out.join(c, "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                                    for n in ("bronze", "silver", "quarantine", "raw_csv")])


def sink_parquet_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch: Parquet files holding its silver output (one) and the rows in them."""
    run = Replay(spark, tables_dir, "sink_parquet_single_file")
    config = run.config.with_(rows_per_file=None)
    _await(start_stateless_query(run.stream(), config, AVAILABLE_NOW, layers=("silver",)))
    files = files_per_batch(spark, run.config.layer_path("silver"))
    rows = rows_per_batch(run.layer("silver"))
    return files.join(rows, "batch_id", "left").select(
        "batch_id", "files", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def quarantine_rate_per_minute(spark: SparkSession, tables_dir: str, slices_per_batch: int = 12) -> DataFrame:
    """Messages and quarantined messages per broker-time minute, kept as a running streaming
    aggregate (update mode) whose changes are appended per batch; the latest change per minute
    is the result."""
    run = Replay(spark, tables_dir, "quarantine_rate_per_minute")
    msgs = records.flag_valid(records.parse_messages(run.stream(slices_per_batch)))
    running = msgs.groupBy(floor_time("kafka_ts", MINUTE_US).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("is_valid"), F.lit(1))).alias("quarantined"),
    )
    folder = f"{run.config.output_path}/quarantine_rate_changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, folder, "changes")

    q = (running.writeStream.queryName("quarantine_rate").outputMode("update")
         .option("checkpointLocation", f"{run.config.checkpoint_root}/quarantine_rate").foreachBatch(write))
    _await(start_stateful(spark, q, AVAILABLE_NOW))
    changes = spark.read.parquet(folder)
    latest = changes.groupBy("minute_start").agg(F.max(F.struct("batch_id", "messages", "quarantined")).alias("m"))
    return latest.select("minute_start", F.col("m.messages").alias("messages"), F.col("m.quarantined").alias("quarantined"))


def stream_decline_alerts(spark: SparkSession, tables_dir: str, slices_per_batch: int = 12) -> DataFrame:
    """Cards declined three times within five minutes, raised while the topic streams in."""
    run = Replay(spark, tables_dir, "stream_decline_alerts")
    alerts = decline_alerts(records.silver_from_envelope(run.stream(slices_per_batch)))
    folder = f"{run.config.output_path}/decline_alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, folder, "alerts")

    q = (alerts.writeStream.queryName("decline_alerts")
         .option("checkpointLocation", f"{run.config.checkpoint_root}/decline_alerts").foreachBatch(write))
    _await(start_stateful(spark, q, AVAILABLE_NOW))
    return spark.read.schema(alerts.schema).parquet(folder)


def silent_card_alerts(
    spark: SparkSession, tables_dir: str, slices_per_batch: int = 12, stop_at: str = "03:00"
) -> DataFrame:
    """Cards that made no payment for thirty minutes, raised while the topic streams in.

    The stream is stopped at ``stop_at`` and goes on from its checkpoint.
    """
    lo, hi = _slice_bounds(spark, tables_dir)
    stop = min(max(last_slice_before(stop_at), lo), hi)
    run = Replay(spark, tables_dir, "silent_card_alerts", slices=(lo, stop))
    folder = f"{run.config.output_path}/silence_alerts"
    for arriving in (None, (stop + 1, hi)):
        if arriving is not None and arriving[0] <= arriving[1]:
            run.extend(arriving)
        alerts = silence_alerts(records.flag_valid(records.parse_messages(run.stream(slices_per_batch))))
        repeats = RepeatCheck()

        def write(batch: DataFrame, batch_id: int) -> None:
            publish_batch(batch, batch_id, folder, "alerts", may_repeat=repeats.first())

        q = (alerts.writeStream.queryName("silence_alerts")
             .option("checkpointLocation", f"{run.config.checkpoint_root}/silence_alerts").foreachBatch(write))
        _await(start_stateful(spark, q, AVAILABLE_NOW))
    return spark.read.schema(alerts.schema).parquet(folder)


def stream_txn_dedup(spark: SparkSession, tables_dir: str, delay: str = "5 minutes") -> DataFrame:
    """Silver rows streamed with re-sent payments dropped by txn_id; state for an id is kept
    only for the watermark delay of broker time."""
    run = Replay(spark, tables_dir, "stream_txn_dedup")
    silver_stream = records.silver_from_envelope(run.stream())
    # Payments without an id aren't copies of each other, so their place in the topic names them.
    unnamed = F.col("txn_id") == ""
    deduped = (
        silver_stream.withColumn("_partition", F.when(unnamed, F.col("partition")))
        .withColumn("_offset", F.when(unnamed, F.col("offset")))
        .withWatermark("kafka_ts", delay)
        .dropDuplicatesWithinWatermark(["txn_id", "_partition", "_offset"])
        .drop("_partition", "_offset")
    )
    folder = f"{run.config.output_path}/silver_dedup"

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, folder, "silver", files=None)

    q = (deduped.writeStream.queryName("txn_dedup")
         .option("checkpointLocation", f"{run.config.checkpoint_root}/txn_dedup").foreachBatch(write))
    _await(start_stateful(spark, q, AVAILABLE_NOW))
    return spark.read.parquet(folder)


def stream_unlanded_messages(
    spark: SparkSession, tables_dir: str, slices_per_batch: tuple[int, int] = (12, 12), stop_after: float = 0.5
) -> DataFrame:
    """Messages that landed in bronze but reached neither silver nor quarantine within ten minutes.

    Stored bronze is one stream, stored silver and quarantine together are the other.
    ``slices_per_batch`` says how fast each is read. The run is stopped after the share ``stop_after``
    of the time covered and goes on from its checkpoint.
    """
    root = work_dir(spark, "stream_unlanded_messages")
    landed = read_layer(spark, table_path(tables_dir, "bronze_landed"), BRONZE_SCHEMA)
    silver_rows = read_layer(spark, table_path(tables_dir, "silver_evening"), SILVER_SCHEMA)
    rejected = read_layer(spark, table_path(tables_dir, "quarantine_evening"), QUARANTINE_SCHEMA)
    routed = silver_rows.select("kafka_ts", F.col("json_str").alias("value")).union(rejected.select("bad_ingest_ts", "bad_json"))
    sources = {
        "bronze": landed,
        "routed": routed.select("*", *(F.lit(0).alias(c) for c in ("topic", "partition", "offset"))),
    }
    bounds = landed.select("kafka_ts").union(routed.select("kafka_ts")).select(
        slice_index("kafka_ts", DEFAULT_ORIGIN, SLICE_SECONDS).alias("slice")
    ).agg(F.min("slice"), F.max("slice")).first()
    folder = f"{root}/layers/unlanded"
    if bounds[0] is None:
        return spark.createDataFrame([], BRONZE_SCHEMA).select("topic", "partition", "offset", "kafka_ts", "value")
    stop = bounds[0] + int((bounds[1] - bounds[0]) * stop_after)
    for slices in ((bounds[0], stop), (stop + 1, bounds[1])):
        if slices[0] > slices[1]:
            continue
        streams = []
        for (name, rows), per_batch in zip(sources.items(), slices_per_batch):
            stage_topic_slices(_as_envelope(rows), f"{root}/{name}", slice_seconds=SLICE_SECONDS, slices=slices)
            streams.append(records.bronze(read_envelope_file_stream(spark, f"{root}/{name}", per_batch)))
        missing = unlanded_messages(*streams)
        repeats = RepeatCheck()

        def write(batch: DataFrame, batch_id: int) -> None:
            publish_batch(batch, batch_id, folder, "unlanded", may_repeat=repeats.first())

        q = (missing.writeStream.queryName("unlanded_messages")
             .option("checkpointLocation", f"{root}/checkpoints/unlanded").foreachBatch(write))
        _await(start_stateful(spark, q, AVAILABLE_NOW))
    return spark.read.schema(missing.schema).parquet(folder)


def _as_envelope(landed: DataFrame) -> DataFrame:
    """Stored messages in the form in which the topic delivers them."""
    return landed.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.col("topic").cast("string").alias("topic"), F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"), F.col("kafka_ts").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
