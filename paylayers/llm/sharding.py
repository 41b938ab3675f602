"""Contiguous shards of nearly equal byte size.

Documents keep the order they come in. Global prefix sums of their sizes, built from one total per
partition, are cut at equal targets: a document belongs to the shard that holds its middle byte.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.llm.ordering import numbered

# Bytes that a record needs in a shard beside its text.
RECORD_OVERHEAD = 16


def record_size(text: Column) -> Column:
    """Bytes of a record: its text in UTF-8 (none for null) and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def place_in_shards(records: DataFrame, order: list[str], n_shards: int, size: str = "size") -> DataFrame:
    """``records`` with shard (0 to ``n_shards`` - 1) and slot (gapless from 0 in each shard).

    Needs a long ``size`` column above 0. Shards follow the given order, so each is one stretch of
    it. A record is never split: one larger than a shard leaves its neighbours short or empty.
    """
    middle = F.col("bytes_before") + F.col(size) / 2
    shard = F.floor(middle * n_shards / F.col("bytes_total")).cast("int")
    placed = numbered(records, order, size).withColumn("shard", F.least(F.lit(n_shards - 1), shard))
    # One row per shard, so the broadcast is bounded by their number.
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return (
        placed.join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("position") - F.col("first"))
        .select(*records.columns, "shard", "slot")
    )


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """``docs`` with their shard (int), which replaces a column of that name.

    Rows follow the order they are stored in if ``docs`` is read from Parquet files, else the
    order of doc_id, where rows with equal ids share a shard. Only ids and sizes are sorted. The
    texts stay where they are and compare their place with the first place of every shard.
    """
    try:
        located = docs.select(
            F.struct("*").alias("row"), F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
        )
    except AnalysisException:
        located = docs.select(F.struct("*").alias("row"), F.struct("doc_id").alias("place"))
    records = located.select("place", record_size(F.col("row.text")).alias("size"))
    placed = place_in_shards(records, ["place"], n_shards)
    # At most n_shards places come back to the driver.
    starts = placed.groupBy("shard").agg(F.min("place").alias("place")).orderBy("shard").collect()
    shard = F.lit(-1)
    for row in starts:
        start = F.struct(*(F.lit(value).alias(name) for name, value in row.place.asDict().items()))
        shard = F.when(F.col("place") >= start, row.shard).otherwise(shard)
    kept = [c for c in docs.columns if c.lower() != "shard"]
    return located.select(*(F.col("row")[c].alias(c) for c in kept), F.greatest(shard, F.lit(0)).alias("shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 40 shards of nearly equal size, in the order of doc_id."""
    text = F.col("text")
    records = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", record_size(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return place_in_shards(records, ["doc_id", "text_crc32"], 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
