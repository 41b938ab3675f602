"""Quality scores from a factorisation machine over words, text structure and metadata.

Every input becomes a categorical feature: hashed words, the marks stuck to words, statistics of
the text's structure cut into steps, and the stored length. The model weighs them one by one and in
pairs, such as "many capitals" together with "few distinct words".
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.llm.factorization import FactorizationMachine, fit_on_labels, held_out, probability_column

N_BUCKETS = 1 << 18
GOOD_FROM = 0.3
_EDGES = re.compile(r"^\W+|\W+$")


def _bucket(name: str) -> int:
    return crc32(name.encode()) % N_BUCKETS


@lru_cache(maxsize=50_000)
def _word_buckets(word: str) -> tuple[int, int]:
    """Buckets of a word's letters, and of the marks at its ends."""
    return _bucket(_EDGES.sub("", word).lower()), _bucket("marks " + "".join(_EDGES.findall(word)))


def _steps(share: float) -> int:
    """A share from 0 to 1 in steps that are finer near 0."""
    return round(10 * math.sqrt(share))


def structure(text: str, words: list[str]) -> dict[str, int]:
    """Statistics of a non-empty text's structure, each cut into a few steps."""
    n, lines = len(words), [x for x in text.split("\n") if x.strip()]
    length = max(1, sum(map(len, words)))
    marks = length - sum(map(str.isalnum, "".join(words)))
    return {
        "words": int(math.log2(n + 1)),
        "distinct": _steps(len(set(words)) / max(1, n)),
        "word length": min(15, length // max(1, n)),
        "capitals": _steps(sum(map(str.isupper, words)) / max(1, n)),
        "marks": _steps(marks / length),
        "lines": int(math.log2(len(lines) + 1)),
        "repeated lines": _steps(1 - len(set(lines)) / max(1, len(lines))),
        "neighbours repeated": _steps(sum(a == b for a, b in zip(words, words[1:])) / max(1, n)),
    }


def quality_buckets(text: str | None, stored_length: float | None) -> np.ndarray:
    """Distinct feature buckets of a text and its stored length; either may be missing."""
    known = stored_length is not None and stored_length == stored_length and stored_length >= 0
    found = {_bucket(f"stored length {int(math.log2(stored_length + 1)) if known else 'unknown'}")}
    words = text.split() if text else []
    if words:
        for word in set(words):
            found.update(_word_buckets(word))
        found.update(_bucket(f"{name}={step}") for name, step in structure(text, words).items())
    else:
        found.add(_bucket("no words"))
    return np.array(sorted(found), dtype=np.int64)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> FactorizationMachine:
    """Learn ``labels.quality`` from at most ``sample_rows`` labelled documents."""
    return fit_on_labels(docs, labels, "quality", quality_buckets, ["text", "n_chars"], N_BUCKETS, sample_rows)


def quality(model: FactorizationMachine, text: Column, stored_length: Column) -> Column:
    """Probability, 0 to 1, that a whole text is good. Defined for null and empty texts too."""
    return probability_column(model, quality_buckets, text, stored_length)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from 0.3 on)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality(model, F.col("text"), F.col("n_chars")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
