"""Near-duplicate documents by SimHash fingerprints, found with a Gray-order index.

Copies are merged first: the search sees every distinct fingerprint once. A fingerprint is cut
into two blocks more than it may have differing bits, so linked fingerprints agree in at least two
whole blocks. Each pair of blocks deals the fingerprints into small buckets, and every bucket is
searched through its own hierarchical index. A bucket returns one link per fingerprint, not all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paylayers.llm.batches import limit_batches
from paylayers.llm.gray_index import GrayIndex
from paylayers.operators.graph import linked_groups
from paylayers.session import checkpoint_root

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 without words.

    Words are split at ASCII white space and A-Z lower-cased. A bit is set if more than half of
    the shingles' hashes set it; repeated shingles count each time. A text with fewer words than a
    shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        part = range(start, min(n, start + HASHES_AT_ONCE))
        hashes = np.fromiter(
            (xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in part), np.dtype("<u8"), len(part)
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column, as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def block_masks(max_bits: int) -> list[int]:
    """Signed masks of every pair among ``max_bits + 2`` blocks of a 64-bit fingerprint."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``max_bits`` of another.

    Following the links reaches exactly what following every near pair would reach.
    """
    buckets = (
        fingerprints.select("fingerprint", F.posexplode(F.array(*(F.lit(m) for m in block_masks(max_bits)))))
        .select("fingerprint", F.col("pos").alias("blocks"), F.col("fingerprint").bitwiseAND(F.col("col")).alias("bits"))
        .repartition("blocks", "bits")
        .sortWithinPartitions("blocks", "bits")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for pdf in batches:
            pdf = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            keys = pdf[["blocks", "bits"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            # The last bucket may go on in the next batch.
            kept = pdf.iloc[starts[-1] :]
            yield _links(pdf["fingerprint"].to_numpy(), starts, max_bits)
        if kept is not None:
            yield _links(kept["fingerprint"].to_numpy(), np.array([0, len(kept)]), max_bits)

    return buckets.mapInPandas(search, "a long, b long")


def _links(codes: np.ndarray, starts: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within each run of ``codes`` between consecutive ``starts``."""
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i in np.flatnonzero(np.diff(starts) > 1):
        index = GrayIndex(codes[starts[i] : starts[i + 1]].view(np.uint64))
        label = index.groups(max_bits)
        moved = np.flatnonzero(label != np.arange(len(label)))
        a.append(index.codes[moved].view(np.int64))
        b.append(index.codes[label[moved]].view(np.int64))
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate group of every row: doc_id, fingerprint (long), component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits. Null and empty texts share fingerprint 0 and link like others. Rows without doc_id take
    part; a group with no id at all has a null ``component_id``. Repeated rows are all returned.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``simhash_groups`` with kept_fingerprint: the smallest that has the group's component_id."""
    limit_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = linked_groups(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named_first = F.struct(F.isnull("first_id"), "first_id", "fingerprint")
    smallest = placed.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.min(named_first)["fingerprint"].alias("kept_fingerprint")
    )
    return marked.join(
        placed.join(smallest, "component").select("fingerprint", "component_id", "kept_fingerprint"), "fingerprint"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id.

    If several rows have that id, one with the smallest fingerprint stays. A row without doc_id stays
    only if no row of its group has one.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("fingerprint") == F.col("kept_fingerprint"))
    extra = _grouped(docs, shingle_words, max_bits).where(~is_kept)
    extra = extra.select(F.col("doc_id").alias("extra_id"), F.col("fingerprint").alias("extra_fingerprint")).distinct()
    marked = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("id"),
        fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"),
    )
    is_extra = F.col("id").eqNullSafe(F.col("extra_id")) & (F.col("fingerprint") == F.col("extra_fingerprint"))
    return marked.join(extra, is_extra, "left_anti").dropDuplicates(["id", "fingerprint"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return simhash_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
