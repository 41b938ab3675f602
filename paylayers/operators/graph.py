"""Connected groups in a graph given as a table of edges.

Randomised contraction: in each round every node moves to the neighbour (or itself) with the
smallest random rank, and each edge is redrawn between the nodes its ends moved to. Edges within
one node disappear and parallel edges merge, so the graph shrinks by a constant share a round
whatever its shape, long chains and hubs included. Rounds run until no edge is left. Each round's
moves are stored; read backwards they lead every node to its group. Both sides of the joins grow
with the graph, so they are sorted merges and never send one side around whole.

Rounds go through working tables, not checkpoints: a checkpointed frame still carries the predicates
of all rounds before it, and with these the time to plan a round doubles from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylayers.plans.common import stage

JOB = "linked_groups"


def user_card_edges(silver_rows: DataFrame, user: str = "user_id", card: str = "card_id") -> DataFrame:
    """Distinct (user, card) pairs of payments where both ids are present."""
    return (
        silver_rows.where(F.col(user).isNotNull() & F.col(card).isNotNull())
        .select(F.col(user).alias("user"), F.col(card).alias("card"))
        .distinct()
    )


def linked_groups(edges: DataFrame) -> DataFrame:
    """Group of every node that has an edge to another node.

    ``edges`` has columns a and b of one type; direction, repeats and loops don't matter, and
    edges with a null end are ignored. Output: node, component (the smallest node of the group).
    """
    edges = stage(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct(), JOB)
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        ranked = {
            c: F.struct(F.xxhash64(F.lit(len(moves)), c).alias("rank"), F.col(c).alias("node")) for c in ("a", "b")
        }
        nearest = stage(
            edges.union(edges.select("b", "a"))
            .groupBy("a")
            .agg(F.min(ranked["b"]).alias("best"))
            .select(F.col("a").alias("node"), F.least(ranked["a"], F.col("best"))["node"].alias("target")),
            JOB,
        )
        moves.append(nearest)
        from_a = nearest.select(F.col("node").alias("a"), F.col("target").alias("to_a"))
        from_b = nearest.select(F.col("node").alias("b"), F.col("target").alias("to_b"))
        edges = stage(
            edges.join(from_a.hint("merge"), "a")
            .join(from_b.hint("merge"), "b")
            .where(F.col("to_a") != F.col("to_b"))
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            JOB,
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    final = moves.pop()
    while moves:
        later = final.select(F.col("node").alias("target"), F.col("target").alias("end"))
        final = moves.pop().join(later.hint("merge"), "target", "left").select("node", F.coalesce("end", "target").alias("target"))
    final = stage(final, JOB)
    smallest = final.groupBy("target").agg(F.min("node").alias("component"))
    return final.join(smallest.hint("merge"), "target").select("node", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every user and card with the smallest user id of its component.

    ``edges`` has columns user, card. Output: node, kind ('user' or 'card'), component.
    """
    user = F.struct(F.lit(0).alias("kind"), F.col("user").alias("id"))
    card = F.struct(F.lit(1).alias("kind"), F.col("card").alias("id"))
    return linked_groups(edges.select(user.alias("a"), card.alias("b"))).select(
        F.col("node.id").alias("node"),
        F.when(F.col("node.kind") == 0, "user").otherwise("card").alias("kind"),
        F.col("component.id").alias("component"),
    )
