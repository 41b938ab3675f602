"""Topic sources: the live Kafka topic, or an offline table of envelope rows.

Everything downstream accepts any DataFrame with the envelope schema, so the same transforms run
on a Kafka stream, a file stream of stored envelopes, or a batch table of them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.config import JobConfig
from paylayers.functions.time import utc_instant
from paylayers.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from paylayers.session import HadoopFS

SCAN_PARTITIONS = "spark.paylayers.scanPartitions"
START_MARKER = "started_at_latest"


def conform_envelope(df: DataFrame) -> DataFrame:
    """Cast a stored table to the envelope schema, in order; extra columns are dropped."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields])


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan round-robin over as many partitions as the session setting
    ``spark.paylayers.scanPartitions`` says; without it the scan keeps its own splits.

    Parsing JSON is CPU-bound, so a small but dense table (one file, few row groups) gains from
    more partitions than its scan has. Large tables have enough splits and need no shuffle.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic (Parquet envelope rows) as a batch DataFrame with the envelope schema."""
    return spread(conform_envelope(spark.read.parquet(path)))


def kafka_options(config: JobConfig, streaming: bool = True) -> dict[str, str]:
    """Options of the Kafka source for the job's settings."""
    opts = {
        "kafka.bootstrap.servers": config.bootstrap_servers,
        "subscribe": config.topic,
        "startingOffsets": config.starting_offsets,
        "failOnDataLoss": "true" if config.fail_on_data_loss else "false",
    }
    if streaming and config.max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(config.max_offsets_per_trigger))
    return opts


def read_kafka_stream(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Subscribe to the topic; needs the Spark Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(config).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def first_start(spark: SparkSession, checkpoints: str, starting: str = "latest") -> datetime | None:
    """When the job that keeps its checkpoints in a folder first started at the newest messages.

    The instant is the modification time of a marker file, so it comes from the storage's own
    clock. Call this once per job, before its first query: all queries of the job, and every
    restart, then skip the same messages. None when the job started at the earliest message; as
    with any stream, ``starting`` counts only as long as the job has no checkpoint.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("a file topic starts at 'earliest' or 'latest'")
    fs = HadoopFS(spark, checkpoints)
    marker = f"{checkpoints.rstrip('/')}/{START_MARKER}"
    if not fs.exists(marker) and (starting == "earliest" or fs.list(checkpoints)):
        return None
    return datetime.fromtimestamp(fs.touch(marker) / 1000, tz=timezone.utc)


def read_envelope_file_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = 1,
    latest_first: bool = False,
    after: datetime | None = None,
) -> DataFrame:
    """Stream stored envelope files in modification-time order with the envelope schema enforced.

    The offline stand-in for the topic: each new file is a batch of messages. ``max_files_per_trigger``
    is the admission cap, as ``maxOffsetsPerTrigger`` is for Kafka. Files last modified at or before
    ``after`` (see ``first_start``) are skipped without being read.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("latestFirst", str(latest_first).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(path)
    if after is not None:
        stream = stream.where(F.col("_metadata.file_modification_time") > utc_instant(after))
    return stream.select(*ENVELOPE_COLUMNS)
