"""Nearest neighbours by cosine with one vantage-point tree per shard.

On unit vectors the largest cosine is the smallest straight-line distance, which obeys the triangle
inequality. A tree splits its vectors at the median distance from a vantage point, and a search
leaves out a half that can't hold anything nearer than what it has. A relax factor above 1 leaves
out more and may miss a neighbour; 1 makes the search exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 128
# Cosines that are equal to this many decimal places tie.
TIE_PLACES = 12
# More than the rounding of cosines can change a sum of three distances.
SLACK = 5e-6


class VantagePointTree:
    """Tree over the rows of ``unit``, vectors of length 1."""

    def __init__(self, unit: np.ndarray):
        self.unit = unit
        # Nodes: (vantage row, radius, inner node, outer node), or the rows of a leaf.
        self.nodes: list[tuple | np.ndarray] = []
        pending = [(np.arange(len(unit)), None)]
        while pending:
            rows, slot = pending.pop()
            here = len(self.nodes)
            if slot:
                self.nodes[slot[0]][slot[1]] = here
            away = self._distance(self.unit[rows], self.unit[rows[:1]])[:, 0] if len(rows) > LEAF else np.zeros(1)
            radius = float(np.median(away))
            inner = away <= radius
            if inner.all():
                self.nodes.append(rows)
                continue
            self.nodes.append([rows[0], radius, -1, -1])
            pending += [(rows[inner], (here, 2)), (rows[~inner], (here, 3))]

    @staticmethod
    def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * np.round(a @ b.T, TIE_PLACES)))

    def nearest(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the ``k`` nearest per query, padded with row -1 at infinity.

        Of rows equally far away, the first ones are taken.
        All queries go down the tree together. Each first enters the half it lies in; a second
        walk visits the halves that the distances found so far can't rule out.
        """
        best = np.full((len(queries), k), np.inf)
        rows = np.full((len(queries), k), -1)
        done = np.full(len(queries), -1)
        for home in (True, False):
            pending = [(0, np.arange(len(queries)))]
            while pending:
                at, active = pending.pop()
                node = self.nodes[at]
                if isinstance(node, np.ndarray):
                    active = active[done[active] != at]
                    # Vectors that are all equally far apart share one leaf of any size.
                    for part in np.split(node, range(LEAF, len(node), LEAF)) if len(active) else ():
                        found = np.hstack([best[active], self._distance(queries[active], self.unit[part])])
                        ids = np.hstack([rows[active], np.broadcast_to(part, (len(active), len(part)))])
                        first = np.lexsort((ids, found), axis=1)[:, :k]
                        best[active] = np.take_along_axis(found, first, axis=1)
                        rows[active] = np.take_along_axis(ids, first, axis=1)
                    if home:
                        done[active] = at
                    continue
                vantage, radius, inner, outer = node
                away = self._distance(queries[active], self.unit[vantage : vantage + 1])[:, 0]
                if home:
                    into_inner, into_outer = away <= radius, away > radius
                else:
                    reach = best[active, -1] / relax + SLACK
                    into_inner, into_outer = away - radius <= reach, radius - away <= reach
                pending += [(n, active[m]) for n, m in ((inner, into_inner), (outer, into_outer)) if m.any()]
        return rows, best


def _is_searchable(vector: Column) -> Column:
    """True for vectors of finite numbers that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _copies(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row of every distinct vector, all rows grouped by vector, and the size of each group."""
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
    group, _ = pd.factorize(np.array([v.tobytes() for v in vectors + 0.0], dtype=object))
    rows, sizes = np.argsort(group, kind="stable"), np.bincount(group)
    return rows[np.cumsum(sizes) - sizes], rows, sizes


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    relax: float = 1.0,
    shard_rows: int = 16_384,
    query_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` candidates with the largest cosine: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query never finds its own vec_id; ties go to the
    smaller vec_id, however many vectors tie. Vectors that are null, all zero, or hold null or
    non-finite numbers take no part, and only vectors of one length meet. Candidates are cut into
    shards and queries into blocks of about the given rows, so the memory of a task stays the same at
    any input size.
    """
    usable = [
        t.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
        .where(_is_searchable(F.col("v")) & F.col("vec_id").isNotNull())
        .withColumn("length", F.size("v"))
        for t in (queries, candidates)
    ]
    counts = [t.count() for t in usable]
    blocks, shards = (max(1, math.ceil(n / size)) for n, size in zip(counts, (query_rows, shard_rows)))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other),
        )

    def search(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "closeness": []})
        shard = shard.sort_values("vec_id", ignore_index=True)
        ids = shard["vec_id"].to_numpy()
        asked, vectors = np.stack(block["v"]), np.stack(shard["v"])
        scaled = [m / np.abs(m).max(axis=1, keepdims=True) for m in (asked, vectors)]
        unit = [m / np.linalg.norm(m, axis=1, keepdims=True) for m in scaled]
        first, copies, n_copies = _copies(vectors)
        # One more, because a query may meet itself.
        found_rows, _ = VantagePointTree(unit[1][first]).nearest(unit[0], k + 1, relax)
        query, place = np.nonzero(found_rows >= 0)
        distinct = found_rows[query, place]
        # Of equal vectors, those with the smallest ids can be among the k nearest.
        taken = np.minimum(n_copies[distinct], k + 1)
        nth = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
        row = copies[np.repeat((np.cumsum(n_copies) - n_copies)[distinct], taken) + nth]
        query = np.repeat(query, taken)
        found = pd.DataFrame(
            {
                "query_id": block["vec_id"].to_numpy()[query],
                "vec_id": ids[row],
                "score": np.einsum("ij,ij->i", unit[0][query], unit[1][row]),
            }
        )
        found["closeness"] = found["score"].round(TIE_PLACES)
        return found[found["query_id"] != found["vec_id"]]

    keys = ["length", "block", "shard"]
    found = (
        dealt(usable[0], "block", blocks, "shard", shards)
        .groupBy(*keys)
        .cogroup(dealt(usable[1], "shard", shards, "block", blocks).groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score double, closeness double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("closeness"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors)
