"""Mix sources by temperature: small sources appear more often than their share of the text.

The weight of a source is its share of all tokens to the power of an exponent between 0 (all equal)
and 1 (as they come). The exponent is bisected to meet a target evenness without repeating any
source too often. The weights become a sequence of blocks: every source is one random permutation
of its documents, repeated as often as its weight asks, and each block takes the next stretch of
every source that the block's token budget holds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.session import work_dir

PROFILE_STEPS = 64
EXPONENTS_AT_ONCE = 32


@dataclass(frozen=True)
class MixTarget:
    """What a mix should reach.

    ``evenness``: entropy of the weights as a share of the largest possible; the mix is no more
    even than that. ``max_repetition``: how often any document may appear; this one wins.
    """

    evenness: float = 0.9
    max_repetition: float = 4.0
    block_tokens: int = 1_000_000
    seed: int = 0


def token_count(text: Column) -> Column:
    """White-space separated words, plus one for the end of the document."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def _place_in_source(seed: int) -> Column:
    """Random but repeatable place of a document in its source's permutation, 0 to 1."""
    mixed = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text"))
    return F.shiftrightunsigned(mixed, 11) / float(1 << 53)


def source_profile(rows: DataFrame) -> DataFrame:
    """Per source its tokens, and how they spread over its permutation in equal steps.

    ``rows`` has source, tokens and place. A null source is a source of its own.
    """
    steps = rows.groupBy("source", F.floor(F.col("place") * PROFILE_STEPS).cast("int").alias("step")).agg(
        F.sum("tokens").alias("tokens")
    )
    by_step = F.map_from_entries(F.collect_list(F.struct("step", "tokens")))
    return steps.groupBy("source").agg(F.sum("tokens").alias("tokens"), by_step.alias("by_step"))


def temperature(profile: DataFrame, target: MixTarget) -> float:
    """Smallest exponent whose weights meet the target.

    Every pass over the sources tries many exponents, so a few passes replace a long bisection.
    """
    log, exponent, total = F.col("log"), F.col("exponent"), F.col("total")
    evenness = F.log(total) - exponent * F.col("log_total") / total
    repetition = (1 - exponent) * (F.col("most") - F.col("least"))
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tried = [low + (high - low) * i / EXPONENTS_AT_ONCE for i in range(EXPONENTS_AT_ONCE)]
        fitting = (
            profile.select(F.log("tokens").alias("log"), F.explode(F.lit(tried)).alias("exponent"))
            .groupBy("exponent")
            .agg(
                F.count("*").alias("n"),
                F.min(log).alias("least"),
                F.max(log).alias("most"),
                F.sum(F.exp(exponent * log)).alias("total"),
                F.sum(F.exp(exponent * log) * log).alias("log_total"),
            )
            .where((evenness <= target.evenness * F.log("n") + 1e-12) & (repetition <= math.log(target.max_repetition)))
            .agg(F.min("exponent"))
            .first()[0]
        )
        passed = EXPONENTS_AT_ONCE if fitting is None else tried.index(fitting)
        if passed == 0:
            return low
        low, high = tried[passed - 1], (tried + [high])[passed]
    return high


def mix_sources(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Every appearance of every document in the mix: row, tokens, weight, epoch, block, shuffle_key.

    ``row`` holds the input columns. The largest source appears once and all others at least once,
    so no document is lost. Sorting by (block, shuffle_key) gives the training order. Equal rows
    land in one place. Null and empty texts count one token. A null source is a source of its own.
    """
    rows = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.col("row.source").alias("source"),
        token_count(F.col("row.text")).alias("tokens"),
        _place_in_source(target.seed).alias("place"),
    )
    # Stored, so that Spark knows its size and moves the documents only if it is too large to.
    stored = work_dir(docs.sparkSession, "source-profile")
    source_profile(rows).write.parquet(stored)
    profile = docs.sparkSession.read.parquet(stored)
    exponent = temperature(profile, target)
    raw = profile.agg(
        F.sum(F.pow("tokens", F.lit(exponent))).alias("weights"),
        F.max("tokens").alias("largest"),
    ).first()
    weights, largest = raw.weights or 1.0, raw.largest or 1
    budget = largest ** (1 - exponent) * weights
    n_blocks = max(1, round(budget / target.block_tokens))

    step_tokens = F.transform(
        F.sequence(F.lit(0), F.lit(PROFILE_STEPS - 1)),
        lambda i: F.coalesce(F.element_at("by_step", i), F.lit(0)) / F.col("tokens"),
    )
    plan = profile.select(
        F.col("source").alias("planned"),
        (F.pow("tokens", F.lit(exponent)) / weights).alias("weight"),
        F.pow(F.lit(float(largest)) / F.col("tokens"), F.lit(1 - exponent)).alias("repetition"),
        step_tokens.alias("steps"),
    ).withColumn(
        "earlier",
        F.transform(
            F.sequence(F.lit(1), F.lit(PROFILE_STEPS)),
            lambda i: F.aggregate(F.slice("steps", 1, i - 1), F.lit(0.0), lambda total, x: total + x),
        ),
    )
    step = F.floor(F.col("place") * PROFILE_STEPS).cast("int")
    within = F.col("place") * PROFILE_STEPS - step
    # Share of the source's tokens that its permutation has before this document.
    reached = F.get("earlier", step) + F.get("steps", step) * within
    appearances = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("planned")))
        .withColumn("reached", reached)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("repetition").cast("int") - 1)))
        .withColumn("time", (F.col("epoch") + F.col("reached")) / F.col("repetition"))
        .where((F.col("time") < 1) | (F.col("epoch") == 0))
    )
    return appearances.select(
        "row",
        "tokens",
        "weight",
        "epoch",
        F.least(F.floor(F.col("time") * n_blocks), F.lit(n_blocks - 1)).cast("long").alias("block"),
        F.xxhash64(F.lit(target.seed), "epoch", "row.doc_id", "row.text").alias("shuffle_key"),
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The mix sorted over all partitions: blocks one after another, each well shuffled."""
    return mixed.repartitionByRange("block", "shuffle_key").sortWithinPartitions("block", "shuffle_key")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block by block, which documents a temperature mix of all sources trains on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    mixed = mix_sources(docs).select(
        "row.doc_id", "row.source", "tokens", "weight", "epoch", "block", "shuffle_key"
    )
    return in_training_order(mixed)
