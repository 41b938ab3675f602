"""Toxicity scores from a factorisation machine over hashed terms.

A linear model adds up one weight per term. The factorisation machine also weighs pairs of terms,
so an insult next to the mention of a group can count for more than both alone.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.llm.factorization import FactorizationMachine, fit_on_labels, held_out, probability_column

N_BUCKETS = 1 << 18
TOXIC_FROM = 0.5
_EDGES = re.compile(r"^\W+|\W+$")


@lru_cache(maxsize=50_000)
def _term_buckets(word: str) -> tuple[int, int]:
    """Buckets of a word and of its stem, the first four letters, which inflected forms share."""
    word = _EDGES.sub("", word)
    return crc32(word.encode()) % N_BUCKETS, crc32(f"{word[:4]}-".encode()) % N_BUCKETS


def term_buckets(text: str | None) -> np.ndarray:
    """Distinct hash buckets of the lower-cased words and stems, without marks at their ends."""
    found: set[int] = set()
    for word in set(text.lower().split()) if text else ():
        found.update(_term_buckets(word))
    return np.array(sorted(found), dtype=np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> FactorizationMachine:
    """Learn ``labels.toxic`` from the texts of at most ``sample_rows`` labelled documents."""
    return fit_on_labels(docs, labels, "toxic", term_buckets, ["text"], N_BUCKETS, sample_rows)


def toxicity(model: FactorizationMachine, text: Column) -> Column:
    """Probability, 0 to 1, that a whole text is toxic. Null and empty texts get the base rate."""
    return probability_column(model, term_buckets, text)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from 0.5 on)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
