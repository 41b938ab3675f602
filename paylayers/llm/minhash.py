"""Near-duplicate documents by MinHash bands, odd sketches and a check of the full shingle sets.

Documents with equal sets are merged first. Sets that share a bucket of any band and whose odd
sketches are near form a family. Only within a family are full sets compared, and only those not
linked yet. Large buckets and families are cut into parts, and every two parts meet in a block of
their own. A block returns at most one link per document, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.llm.batches import limit_batches
from paylayers.llm.odd_sketch import SKETCH_BITS, expected_ones, shingle_set, sketch
from paylayers.operators.graph import linked_groups
from paylayers.plans.common import stage

SKETCHED = "n_shingles long, digest binary, buckets array<long>, sketch array<long>"
JOB = "minhash"
# A part of a bucket or family holds so many documents and shingles, and a block two parts at most.
PART_DOCS = 1000
PART_SHINGLES = 1 << 20
COMPARED_AT_ONCE = 64
NEAREST_FIRST = 3


def sketches(text: Column, shingle_words: int) -> Column:
    """Set size, digest, band buckets and odd sketch of a text; all null but the size without words."""

    @F.pandas_udf(SKETCHED)
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, shingle_words)
            rows.append((len(shingles), *(sketch(shingles) if shingles else (None, None, None))))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "buckets", "sketch"])

    return of(text.cast("binary"))


def _in_blocks(rows: DataFrame, key: str, parts: Column) -> DataFrame:
    """``rows`` with block, dealt so that any two of one ``key`` meet in some block.

    The rows of a key are cut into ``parts``, a column of equal value within the key. Also part, to
    tell which rows of a block to compare: two parts if it has them, or else one with itself.
    """
    part = F.pmod(F.xxhash64("doc_id"), parts)
    met = rows.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    return met.withColumn("block", F.struct(key, F.least("part", "other"), F.greatest("part", "other"))).drop("other")


def _links_of_blocks(blocks: DataFrame, find: Callable[[pd.DataFrame], tuple[list, list]]) -> DataFrame:
    """Links (a, b) that ``find`` sees in each block of rows."""
    rows = blocks.withColumn("block", F.xxhash64("block")).repartition("block").sortWithinPartitions("block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = []
        for pdf in batches:
            block = pdf["block"].to_numpy()
            starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(pdf) else [0]
            # The last block may go on in the next batch.
            if kept and len(pdf) and kept[0]["block"].iloc[0] != block[0]:
                yield found([pd.concat(kept, ignore_index=True)])
                kept = []
            if len(starts) > 1:
                first = pd.concat([*kept, pdf.iloc[: starts[1]]], ignore_index=True)
                yield found([first, *(pdf.iloc[i:j] for i, j in zip(starts[1:], starts[2:]))])
                kept = []
            kept.append(pdf.iloc[starts[-1] :])
        if kept:
            yield found([pd.concat(kept, ignore_index=True)])

    def found(blocks: list[pd.DataFrame]) -> pd.DataFrame:
        links = [find(block) for block in blocks if len(block) > 1]
        return pd.DataFrame({"a": [i for a, _ in links for i in a], "b": [i for _, b in links for i in b]}, dtype="int64")

    return rows.mapInPandas(search, "a long, b long")


class _Sketches:
    """The sketches of a block, to ask which sets may be similar to given ones."""

    def __init__(self, block: pd.DataFrame, percent: int):
        self.codes = np.stack(block["sketch"].to_numpy()).view(np.uint64)
        self.sizes = block["n_shingles"].to_numpy()
        self.percent, self.most_ones = percent, expected_ones(percent / 100, deviations=5)

    def ones(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Differing bits of each row's and each other's sketch; more than there are if too different."""
        ones = np.bitwise_count(self.codes[rows, None] ^ self.codes[others]).sum(axis=2, dtype=np.int64)
        a, b = self.sizes[rows, None], self.sizes[others]
        near = (ones <= self.most_ones) & (np.minimum(a, b) * 100 >= np.maximum(a, b) * self.percent)
        return np.where(near, ones, SKETCH_BITS + 1)


def _family_links(block: pd.DataFrame, percent: int) -> tuple[list, list]:
    """Links that join all sets of a bucket that near sketches lead to."""
    sketches, ids = _Sketches(block, percent), block["doc_id"].to_numpy()
    unseen, a, b = np.arange(len(ids)), [], []
    while len(unseen):
        first, unseen = unseen[:1], unseen[1:]
        reached = first
        while len(reached) and len(unseen):
            rows, reached = reached[:COMPARED_AT_ONCE], reached[COMPARED_AT_ONCE:]
            near = (sketches.ones(rows, unseen) <= SKETCH_BITS).any(axis=0)
            a += ids[unseen[near]].tolist()
            b += ids[first].tolist() * int(near.sum())
            reached, unseen = np.append(reached, unseen[near]), unseen[~near]
    return a, b


def _similar_links(block: pd.DataFrame, shingle_words: int, percent: int) -> tuple[list, list]:
    """Links that join all sets of a family that similar full sets lead to.

    Every set is first compared with its nearest few by sketch, which joins most of a group. Then it's
    compared with all near ones that aren't in its group yet.
    """
    sketches, ids, part = _Sketches(block, percent), block["doc_id"].to_numpy(), block["part"].to_numpy()
    sets = [{hash(s) for s in shingle_set(text, shingle_words)} for text in block["text"]]
    group, a, b = np.arange(len(ids)), [], []
    two_parts = part.min() != part.max()
    for most in (NEAREST_FIRST, len(ids)):
        for i in range(len(ids)):
            others = np.flatnonzero((group != group[i]) & ((part != part[i]) | (not two_parts)))
            ones = sketches.ones(np.array([i]), others)[0]
            order = np.argsort(ones, kind="stable")[:most]
            for j in others[order[ones[order] <= SKETCH_BITS]]:
                if group[i] != group[j]:
                    common = len(sets[i] & sets[j])
                    if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                        group[group == group[j]] = group[i]
                        a.append(ids[i])
                        b.append(ids[j])
    return a, b


def jaccard_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate group of every row: doc_id, n_shingles, component_id.

    Documents are linked if their sets of word shingles have a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest doc_id reachable over links. A pair of exactly 80 percent
    shares no bucket, and so needs another way to be linked, in 3 of a million cases; more similar
    ones practically never. Null texts and texts without words have no shingles and no links.
    Repeated rows are all returned. Rows without doc_id are in the group of an equal text with one,
    and otherwise have a null ``component_id``.
    """
    limit_batches(docs.sparkSession)
    marked = stage(docs.select("doc_id", sketches(F.col("text"), shingle_words).alias("s")).select("doc_id", "s.*"), JOB)
    equal = stage(
        marked.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n_shingles", "buckets", "sketch"))),
        JOB,
    )
    named = equal.where(F.col("first_id").isNotNull()).withColumnRenamed("first_id", "doc_id")
    members = named.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = members.join(shared, "bucket").join(named.select("doc_id", "n_shingles", "sketch"), "doc_id")
    blocks = _in_blocks(buckets, "bucket", F.ceil(F.col("size") / PART_DOCS))
    near = _links_of_blocks(blocks, lambda block: _family_links(block, percent))
    families = stage(linked_groups(near).withColumnRenamed("node", "doc_id"), JOB)

    related = named.select("doc_id", "n_shingles", "sketch").join(families, "doc_id")
    # Stored, so that Spark knows its size when it chooses how to join it with the texts.
    related = stage(related, JOB)
    sizes = related.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("docs") / PART_DOCS, F.col("shingles") / PART_SHINGLES))
    sized = related.join(sizes.select("component", parts.alias("parts")), "component")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    blocks = _in_blocks(texts.join(stage(sized, JOB), "doc_id"), "component", F.col("parts"))
    links = _links_of_blocks(
        blocks.select("block", "part", "doc_id", "n_shingles", "sketch", "text"),
        lambda block: _similar_links(block, shingle_words, percent),
    )
    groups = linked_groups(links)
    placed = equal.select("digest", F.col("first_id").alias("node"))
    placed = placed.join(groups, "node", "left").withColumn("node", F.coalesce("component", "node"))
    return marked.join(placed.select("digest", "node"), "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id")).alias("component_id")
    )


def shingle_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document by shingles of four words, and which one of it to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return jaccard_groups(docs, shingle_words=4).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
