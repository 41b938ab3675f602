"""Decline scores that merchants and cards pass on to each other."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylayers.session import checkpoint_root

ENDS = {"merchant": "card_id", "card_id": "merchant"}


def spread_declines(silver_rows: DataFrame, own: float = 0.5, error: float = 1e-5) -> DataFrame:
    """One row per merchant and per card: kind, node, payments, own_rate and score.

    own_rate is the node's share of declined payments. Its score is ``own`` parts own_rate and the
    rest the mean score of those it deals with, once per payment. Payments without merchant or card,
    or neither approved nor declined, don't count.

    Scores start at own_rate and are passed from merchants to cards and back. A round shrinks the
    distance to the solution by (1 - own) squared whatever the graph, so the number of rounds follows
    from ``error``, the largest distance allowed.
    """
    if not 0 < own < 1 or not 0 < error < 1:
        raise ValueError("own and error must lie between 0 and 1")
    checkpoint_root(silver_rows.sparkSession)
    counted = F.col("merchant").isNotNull() & F.col("card_id").isNotNull() & F.col("status").isin("APPROVED", "DECLINED")
    links = (
        silver_rows.where(counted)
        .groupBy("merchant", "card_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.count(F.when(F.col("status") == "DECLINED", 1)).alias("declined"))
        .checkpoint()
    )
    nodes = {
        end: links.groupBy(end)
        .agg(F.sum("payments").alias("payments"), (F.sum("declined") / F.sum("payments")).alias("own_rate"))
        .checkpoint()
        for end in ENDS
    }

    def hear(end: str, others: DataFrame) -> DataFrame:
        """Scores of the nodes at ``end``, given those at the other end of their payments."""
        told = links.join(others.select(ENDS[end], "score"), ENDS[end]).groupBy(end).agg(
            (F.sum(F.col("payments") * F.col("score")) / F.sum("payments")).alias("told")
        )
        score = own * F.col("own_rate") + (1 - own) * F.col("told")
        return nodes[end].join(told, end).select(end, "payments", "own_rate", score.alias("score"))

    merchants = nodes["merchant"].withColumn("score", F.col("own_rate"))
    for _ in range(math.ceil(math.log(error) / (2 * math.log(1 - own)))):
        merchants = hear("merchant", hear("card_id", merchants)).checkpoint()
    cards = hear("card_id", merchants)
    return merchants.select(F.lit("merchant").alias("kind"), F.col("merchant").alias("node"), "payments", "own_rate", "score").union(
        cards.select(F.lit("card"), "card_id", "payments", "own_rate", "score")
    )
