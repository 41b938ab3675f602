"""Shared plumbing of the batch jobs: table paths, the silver frame, layer writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylayers.operators import records
from paylayers.session import work_dir
from paylayers.sources.topic import read_topic_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic as envelope rows."""
    return read_topic_table(spark, table_path(tables_dir, "txn_topic"))


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_messages(topic(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the stored topic, with partition and offset."""
    return records.silver_from_envelope(topic(spark, tables_dir))


def write_table(df: DataFrame, path: str) -> str:
    """Write a new Parquet table; a folder that already exists is an error, never replaced."""
    df.write.parquet(path)
    return path


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write a (narrow) intermediate once as a Parquet working table and read it back.

    Operators that use their input in several branches (statistics joined back to rows, chunk
    summaries stitched to rows) would otherwise re-scan and re-parse the messages per branch.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, job)}/staged"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_and_read(df: DataFrame, job: str, layer: str, schema: T.StructType | None = None) -> DataFrame:
    """Write a layer as Parquet below a fresh job folder and return it read back.

    The written table also cuts the plan's lineage for whatever reads it next.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, job)}/{layer}"
    write_table(df, path)
    reader = spark.read.schema(schema or df.schema)
    return reader.parquet(path)
