"""Publishing payment records to the transactions topic as keyed messages.

The live sink is Spark's Kafka writer with gzip compression, leader acknowledgement, 5 retries
and one request in flight. Kafka's default partitioner
hashes the key, so one card always lands on one partition. The offline sink appends the same
envelope rows to a Parquet topic table, with the partition a hash of the key alone and offsets
that increase in send order within each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.config import JobConfig
from paylayers.functions.payload import encode_key, encode_value
from paylayers.schemas import ENVELOPE_SCHEMA
from paylayers.session import HadoopFS

# Producer settings passed through to the Kafka client.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.compression.type": "gzip",
    "kafka.retries": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.linger.ms": "75",
    "kafka.batch.size": "65536",
    "kafka.buffer.memory": "67108864",
    "kafka.retry.backoff.ms": "200",
    "kafka.request.timeout.ms": "30000",
    "kafka.max.block.ms": "60000",
}
TOPIC_PARTITIONS = 3


def encode_records(records: DataFrame) -> DataFrame:
    """txn_id, key (card id bytes) and value (the record as UTF-8 JSON bytes)."""
    return records.select("txn_id", encode_key("card_id").alias("key"), encode_value().alias("value"))


def kafka_sink_options(config: JobConfig) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": config.bootstrap_servers, "topic": config.topic}
    opts.update(PRODUCER_OPTIONS)
    return opts


def write_to_kafka(messages: DataFrame, config: JobConfig) -> None:
    """Send key/value rows to the topic; needs the Spark Kafka connector on the classpath."""
    messages.select("key", "value").write.format("kafka").options(**kafka_sink_options(config)).save()


def key_partition(key: F.Column, partitions: int = TOPIC_PARTITIONS) -> F.Column:
    """A partition chosen from the key alone (NULL keys share one partition)."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def append_to_offline_topic(messages: DataFrame, topic_path: str, topic: str = "transactions",
                            partitions: int = TOPIC_PARTITIONS) -> None:
    """Append key/value rows to a Parquet topic table as envelope rows.

    Offsets continue after the largest offset already stored in each partition and increase in
    the order the rows are sent (Spark partition, then position), without a global sort.
    """
    spark = messages.sparkSession
    fs = HadoopFS(spark, topic_path)
    base = F.lit(0).cast("long")
    keyed = messages.select("key", "value", key_partition(F.col("key"), partitions).alias("partition"))
    if fs.exists(topic_path):
        existing = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_path)
        # One row per topic partition, so the broadcast is bounded by the partition count.
        last = existing.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
        keyed = keyed.join(F.broadcast(last), "partition", "left")
        base = F.coalesce(F.col("next_offset"), F.lit(0).cast("long"))
    else:
        keyed = keyed.withColumn("next_offset", F.lit(None).cast("long"))
    stamp = F.current_timestamp()
    envelope = keyed.select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (base + F.monotonically_increasing_id()).alias("offset"),
        stamp.alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    envelope.write.mode("append").parquet(topic_path)


def publish_records(spark: SparkSession, records: DataFrame, topic_path: str) -> DataFrame:
    """Encode payment records and append them to the offline topic; returns the topic as read back."""
    append_to_offline_topic(encode_records(records), topic_path)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_path)
