"""Producer-side jobs: encode payment records as keyed messages and publish them.

Each function takes a session and the folder holding the stored tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylayers.plans.common import table_path
from paylayers.schemas import PAYLOAD_SCHEMA
from paylayers.session import work_dir
from paylayers.sinks.topic import encode_records, publish_records


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(tables_dir, "payment_records"))


def encode_payment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment records as keyed messages: card id bytes as key, the record's JSON as value."""
    return encode_records(_records(spark, tables_dir))


def publish_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment records published to the (offline) transactions topic, as the topic then holds them."""
    topic_path = f"{work_dir(spark, 'publish_to_topic')}/transactions"
    return publish_records(spark, _records(spark, tables_dir), topic_path).select(
        "key", "value", "topic", "partition", "offset"
    )
