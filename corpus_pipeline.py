"""From raw documents to training shards.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame. Its result is
written as Parquet and read again as the next stage's documents, so a lost executor or a restart
never repeats more than one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.llm.decontamination import remove_passages
from paylayers.llm.mixing import in_training_order, mix_sources
from paylayers.llm.sharding import shard_documents
from paylayers.llm.simhash import keep_one_per_group
from paylayers.llm.toxicity import TOXIC_FROM, fit_toxicity, toxicity
from paylayers.session import work_dir

N_SHARDS = 40


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't find toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity(model, F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by three or fewer bits."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=3)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages: these are cut out, mostly copied documents dropped."""
    return remove_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in training order, those of small sources repeated."""
    return in_training_order(mix_sources(docs)).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their shard, in the order they are stored in."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stored = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
