"""The streaming medallion job: one stateless fan-out query and one watermarked gold query.

* The stateless query reads each micro-batch once, persists it, and publishes bronze,
  quarantine, silver and the CSV mirror from it, so the four layers always cover the same
  offsets. Optionally it also captures the rows the gold stream drops as late.
* The gold query aggregates silver per key and event-time window behind a watermark in append
  mode; window state lives in its checkpoint and is evicted once a window is emitted.

Both publish with batch-stamped, retry-safe file names and apply keep-latest retention.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paylayers.config import LAYER_FORMAT, LAYER_PREFIX, STATE_STORES, JobConfig
from paylayers.functions.payload import parse_payload
from paylayers.operators import records
from paylayers.operators.rollups import amount_aggregates
from paylayers.schemas import BRONZE_SCHEMA, GOLD_COLUMNS
from paylayers.session import HadoopFS
from paylayers.sinks.publish import apply_retention, publish_batch
from paylayers.streaming.watermark import WatermarkLog, interval_us

STATELESS_LAYERS = ("bronze", "quarantine", "silver", "raw_csv")
LATE_COLUMNS = ("partition", "offset", "card_id", "event_time", "amount")


@dataclass
class StreamTrigger:
    """How the queries are triggered: a processing-time interval, or all available data now."""

    interval: str | None = None
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval or "30 seconds")


def _has_published_files(spark: SparkSession, folder: str) -> bool:
    fs = HadoopFS(spark, folder)
    return any(not is_dir for _, is_dir, _, _ in fs.list(folder))


def _checkpoint_is_new(spark: SparkSession, chk: str) -> bool:
    fs = HadoopFS(spark, chk)
    return not fs.exists(f"{chk.rstrip('/')}/offsets")


def guard_new_checkpoint(spark: SparkSession, chk: str, folders: list[str]) -> None:
    """Refuse to start a new checkpoint over layers that already hold batches: batch ids would
    restart at 0 and overwrite earlier output."""
    if _checkpoint_is_new(spark, chk):
        busy = [f for f in folders if _has_published_files(spark, f)]
        if busy:
            raise RuntimeError(f"new checkpoint {chk} over layers that already hold batches: {busy}")


class RepeatCheck:
    """Tells whether a batch may have been published before: only the first one after a start can."""

    def __init__(self):
        self._started = False

    def first(self) -> bool:
        first, self._started = not self._started, True
        return first


def with_trailing_ids(df: DataFrame) -> DataFrame:
    """Move partition and offset to the end, after the layer's published columns."""
    rest = [c for c in df.columns if c not in ("partition", "offset")]
    return df.select(*rest, "partition", "offset")


def late_rows(silver_rows: DataFrame, threshold_us: int | None, window_us: int) -> DataFrame:
    """Silver rows whose window already closed for the gold stream: window end at or before the
    lateness threshold (epoch microseconds)."""
    if threshold_us is None:
        return silver_rows.limit(0)
    t = F.unix_micros("event_time")
    window_end = t - F.pmod(t, F.lit(window_us)) + F.lit(window_us)
    return silver_rows.where(F.col("event_time").isNotNull() & (window_end <= F.lit(threshold_us)))


def parsed_layers(msgs: DataFrame, config: JobConfig) -> dict[str, DataFrame]:
    """Quarantine, silver and the CSV mirror of parsed messages that have their event time."""
    valid = records.valid_rows(msgs, config.required_fields)
    quarantined = records.quarantine(msgs, config.required_fields)
    if config.quarantine_unparseable_time:
        valid, untimed = records.route_unparseable_time(valid)
        quarantined = quarantined.unionByName(untimed)
    if config.layer_ids:
        quarantined, silver_rows = with_trailing_ids(quarantined), with_trailing_ids(records.typed(valid))
    else:
        quarantined, silver_rows = quarantined.drop("partition", "offset"), records.typed(valid, with_ids=False)
    return {"quarantine": quarantined, "silver": silver_rows, "raw_csv": records.payload_mirror(valid)}


def stateless_batch_writer(
    folders: dict[str, str],
    config: JobConfig,
    capture_late: bool = False,
    watermark_log: WatermarkLog | None = None,
    layers: tuple[str, ...] = STATELESS_LAYERS,
) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function of the stateless query; publishes ``layers``."""
    publishes_parsed = any(layer != "bronze" for layer in layers)
    parses = capture_late or publishes_parsed
    # A single layer in a fixed number of files is read once, so nothing is kept for a second reading.
    read_once = len(layers) == 1 and not capture_late and config.rows_per_file is None
    repeats = RepeatCheck()
    published: dict[str, set[str]] = {layer: set() for layer in layers}
    # Building this large expression takes longer than parsing a small batch with it.
    payload = parse_payload("json_str")

    def publish(layer: str, rows: DataFrame, batch_id: int, files: int, may_repeat: bool, cached: bool = True) -> None:
        names = publish_batch(rows, batch_id, folders[layer], LAYER_PREFIX[layer], fmt=LAYER_FORMAT[layer], files=files,
                              skip_empty=config.skip_empty_batches, cached=cached, may_repeat=may_repeat)
        if config.max_files_per_sink is not None:
            published[layer].update(names)
            apply_retention(rows.sparkSession, folders[layer], config.max_files_per_sink, LAYER_PREFIX[layer],
                            own=published[layer])

    def kept_messages(timed: DataFrame) -> DataFrame:
        # Keep only what is read again: validation needs no second copy of the other payload fields.
        required = F.struct(*[F.col("data")[name].alias(name) for name in config.required_fields])
        landed = ("key", "topic", "json_str", "kafka_ts") if "bronze" in layers else ()
        kept = [c for c in timed.columns if c != "data"] if publishes_parsed else [*LATE_COLUMNS, *landed]
        return timed.select(*kept, F.when(F.col("data").isNotNull(), required).alias("data"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        may_repeat = repeats.first()
        if not parses and config.rows_per_file is None:
            # Bronze alone is a plain copy of the batch: nothing to parse and nothing to share.
            for layer in layers:
                publish(layer, records.bronze(batch), batch_id, config.files_per_batch, may_repeat)
            return
        # Bronze is written from the parsed messages too, so a batch and its long texts are kept once.
        landed = records.bronze(batch)
        if not parses:
            msgs = landed.persist()
        else:
            parsed = records.parse_messages(landed, "value", payload, keep=("key", "topic") if "bronze" in layers else ())
            timed = records.with_event_time(parsed, config.fallback_patterns)
            if read_once:
                # All tasks parse, and the writing tasks only get the finished rows.
                for layer in layers:
                    publish(layer, parsed_layers(timed, config)[layer], batch_id, config.files_per_batch, may_repeat,
                            cached=False)
                return
            msgs = kept_messages(timed).persist()
        try:
            # Fill the cache with one task per input partition; the writes below, which may use a
            # single task for a single file, then only copy rows out of it.
            event_us = F.when(records.is_valid(config.required_fields), F.unix_micros("event_time"))
            if parses:
                messages, batch_max = msgs.agg(F.count(F.lit(1)), F.max(event_us)).first()
            else:
                messages, batch_max = msgs.count(), None
            files = max(config.files_per_batch, math.ceil(messages / (config.rows_per_file or math.inf)))
            outputs = {}
            if "bronze" in layers:
                outputs["bronze"] = msgs.withColumnRenamed("json_str", "value").select(*BRONZE_SCHEMA.names)
            if publishes_parsed:
                outputs |= parsed_layers(msgs, config)

            # The layers are independent writes of the same persisted batch: submit them together.
            # The worker threads inherit this thread's job properties, so stopping the query
            # also cancels their jobs.
            if len(layers) > 1:
                target = inheritable_thread_target(spark)(publish)
                with ThreadPoolExecutor(max_workers=len(layers)) as pool:
                    for future in [pool.submit(target, layer, outputs[layer], batch_id, files, may_repeat) for layer in layers]:
                        future.result()
            else:
                for layer in layers:
                    publish(layer, outputs[layer], batch_id, files, may_repeat)
            if capture_late and watermark_log is not None:
                watermark_log.record(batch_id, batch_max)
                threshold = watermark_log.late_threshold_us(batch_id)
                valid = records.valid_rows(msgs, config.required_fields)
                late = late_rows(valid, threshold, interval_us(config.window_duration)).select(
                    *LATE_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id")
                )
                # In a large batch all tasks look for late rows, and only those go to the writing task.
                publish_batch(late, batch_id, folders["late"], "late", files=config.files_per_batch,
                              cached=files == config.files_per_batch, may_repeat=may_repeat)
        finally:
            msgs.unpersist()

    return write


def start_stateless_query(
    source: DataFrame,
    config: JobConfig,
    trigger: StreamTrigger,
    capture_late: bool = False,
    query_name: str = "stateless_layers",
    layers: tuple[str, ...] = STATELESS_LAYERS,
) -> StreamingQuery:
    """Start the query that publishes bronze, quarantine, silver and the CSV mirror (or the
    chosen subset of them) from one read of each micro-batch."""
    spark = source.sparkSession
    folders = {layer: config.layer_path(layer) for layer in STATELESS_LAYERS}
    folders["late"] = f"{config.output_path.rstrip('/')}/late"
    chk = f"{config.checkpoint_root.rstrip('/')}/{query_name}"
    guard_new_checkpoint(spark, chk, list(folders.values()))
    wm_log = WatermarkLog(spark, f"{chk}_watermarks", config.watermark_delay) if capture_late else None
    writer = (
        source.writeStream.queryName(query_name)
        .option("checkpointLocation", chk)
        .foreachBatch(stateless_batch_writer(folders, config, capture_late, wm_log, layers))
    )
    return trigger.apply(writer).start()


def start_stateful(
    spark: SparkSession,
    writer: DataStreamWriter,
    trigger: StreamTrigger,
    state_partitions: int | None = None,
    state_store: str = "default",
) -> StreamingQuery:
    """Start a query that keeps state between micro-batches.

    Every micro-batch loads and commits each state partition, however little it holds, so there are
    only as many as the session has cores (and at most its shuffle partitions) unless
    ``state_partitions`` says otherwise. A checkpoint keeps the number of its first start.
    """
    partitions = "spark.sql.shuffle.partitions"
    if not state_partitions:
        state_partitions = min(spark.sparkContext.defaultParallelism, int(spark.conf.get(partitions)))
    settings = {partitions: str(int(state_partitions))}
    if STATE_STORES[state_store]:
        settings["spark.sql.streaming.stateStore.providerClass"] = STATE_STORES[state_store]
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return trigger.apply(writer).start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def gold_stream(silver_stream: DataFrame, config: JobConfig) -> DataFrame:
    """Watermarked per-key window aggregate of a silver stream, flattened to the gold columns."""
    agg = (
        silver_stream.withWatermark("event_time", config.watermark_delay)
        .groupBy(F.window("event_time", config.window_duration).alias("w"), *config.group_keys)
        .agg(*amount_aggregates())
    )
    return agg.select(
        *config.group_keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "txn_count", "sum_amount", "avg_amount", "max_amount",
    )


def start_gold_query(
    source: DataFrame,
    config: JobConfig,
    trigger: StreamTrigger,
    state_partitions: int | None = None,
    query_name: str = "gold",
) -> StreamingQuery:
    """Start the watermarked gold query (append mode, one publish per micro-batch).

    ``state_partitions`` is explained at ``start_stateful``. ``config.state_store`` chooses the
    state store provider ("rocksdb" keeps window state off the JVM heap for many open windows);
    keep the same provider for the life of a checkpoint.
    """
    spark = source.sparkSession
    folder = config.layer_path("gold")
    chk = f"{config.checkpoint_root.rstrip('/')}/{query_name}"
    guard_new_checkpoint(spark, chk, [folder])
    # Only what the windows are made of is parsed.
    fields = (*config.required_fields, *config.group_keys, "event_ts", "amount")
    payments = records.valid_rows(records.parse_messages(source, fields=fields), config.required_fields)
    gold = gold_stream(records.with_event_time(payments, config.fallback_patterns), config)
    cols = GOLD_COLUMNS if tuple(config.group_keys) == ("card_id",) else gold.columns

    repeats = RepeatCheck()
    published: set[str] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        files = publish_batch(batch.select(*cols), batch_id, folder, LAYER_PREFIX["gold"], files=config.files_per_batch,
                              skip_empty=config.skip_empty_batches, may_repeat=repeats.first())
        if config.max_files_per_sink is not None:
            published.update(files)
            apply_retention(batch.sparkSession, folder, config.max_files_per_sink, LAYER_PREFIX["gold"], own=published)

    writer = (
        gold.writeStream.queryName(query_name)
        .outputMode("append")
        .option("checkpointLocation", chk)
        .foreachBatch(write)
    )
    return start_stateful(spark, writer, trigger, state_partitions, config.state_store)


def start_preview(silver_stream: DataFrame, rows: int = 10, trigger: StreamTrigger | None = None) -> StreamingQuery:
    """Console preview of silver: up to ``rows`` untruncated rows per micro-batch, append mode.

    Without a trigger it runs micro-batches as data arrives, with no checkpoint of its own.
    """
    writer = (
        records.preview(silver_stream)
        .writeStream.queryName("silver_preview")
        .format("console")
        .option("truncate", "false")
        .option("numRows", rows)
        .outputMode("append")
    )
    return (trigger.apply(writer) if trigger else writer).start()


def run_medallion(
    source_factory: Callable[[], DataFrame],
    config: JobConfig,
    trigger: StreamTrigger,
    capture_late: bool = False,
    state_partitions: int | None = None,
    timeout_s: float | None = None,
) -> list[StreamingQuery]:
    """Start the whole job: stateless layers, gold, and the preview when enabled.

    With an ``available_now`` trigger it waits for every query to finish; otherwise it returns
    the running queries (wait with ``spark.streams.awaitAnyTermination()``).
    """
    queries = [
        start_stateless_query(source_factory(), config, trigger, capture_late=capture_late),
        start_gold_query(source_factory(), config, trigger, state_partitions=state_partitions),
    ]
    if config.show_previews:
        src = source_factory()
        queries.append(start_preview(records.silver(records.valid_rows(records.parse_messages(src))),
                                     trigger=trigger))
    if trigger.available_now:
        for q in queries:
            q.awaitTermination(timeout_s)
            if q.isActive:
                q.stop()
                raise TimeoutError(f"query {q.name} did not finish in time")
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))
    return queries


__all__ = [
    "StreamTrigger",
    "guard_new_checkpoint",
    "late_rows",
    "start_stateless_query",
    "start_stateful",
    "gold_stream",
    "start_gold_query",
    "start_preview",
    "run_medallion",
]
