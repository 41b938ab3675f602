"""Find and remove benchmark passages in documents.

The benchmark items form one suffix automaton. Every document streams through it once, word by
word, which finds all shared passages whatever their place or length. A benchmark too large for one
automaton is split into blocks, and the documents pass through one block after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylayers.llm.batches import limit_batches
from paylayers.llm.suffix_automaton import SuffixAutomaton
from paylayers.session import checkpoint_root

WINDOW_WORDS = 10
BLOCK_WORDS = 500_000
_FOUND = "struct<n_words:bigint,spans:array<array<bigint>>,items:array<string>>"
_IS_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# Lower-cases A-Z and turns every byte that isn't part of a word into a space.
_TO_WORDS = bytes(b if _IS_WORD.match(bytes([b])) else 32 for b in bytes(range(256)).lower())
_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: digits, letters and everything beyond ASCII."""
    return text.translate(_TO_WORDS).split() if text else []


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark's items in blocks of about ``block_words`` words; the driver holds one.

    An empty benchmark is one empty block, so that documents always get their words counted.
    """
    block, held, any_full = [], 0, False
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for name, text in rows.toLocalIterator():
        block.append((name, words_of(text)))
        held += len(block[-1][1])
        if held >= block_words:
            yield block
            block, held, any_full = [], 0, True
    if block or not any_full:
        yield block


def _scan(automaton, text: Column, found: Column) -> Column:
    """``found`` with what the broadcast automaton finds in ``text`` added."""

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for value, spans, items in zip(texts, earlier["spans"], earlier["items"]):
            words = words_of(value)
            new_spans, new_items = automaton.value.matches(words)
            merged: list[list[int]] = []
            for start, end in sorted([*map(list, spans), *new_spans]):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([int(start), int(end)])
            rows.append((len(words), merged, sorted(new_items.union(items) - {None})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan(text.cast("binary"), found)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Columns row (the input columns) and found: n_words, spans of hit words, and items.

    A window is ``window_words`` consecutive words of an item, or a whole shorter item. Null and
    empty texts have no words, and items without words match nothing. Passages of items without id
    count, but items can't list them.
    """
    limit_batches(docs.sparkSession)
    nothing = F.struct(
        F.lit(0).alias("n_words"), F.array().alias("spans"), F.array().alias("items")
    ).cast(_FOUND)
    scanned = docs.select(F.struct("*").alias("row"), nothing.alias("found"))
    for number, block in enumerate(_blocks(benchmark, block_words)):
        if number:  # a pass of its own, so that no task holds two automata
            checkpoint_root(docs.sparkSession)
            scanned = scanned.checkpoint()
        # Its size is bounded by block_words.
        automaton = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block, window_words))
        scanned = scanned.select("row", _scan(automaton, F.col("row.text"), F.col("found")).alias("found"))
    return scanned


def _without(text: str, spans) -> str:
    """``text`` without the words in ``spans``, [start, end) word positions, and what is between."""
    places = [m.span() for m in _WORDS.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[int(start)][0]])
        at = places[int(end) - 1][1]
    return "".join([*kept, text[at:]])


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, max_coverage: float = 0.5, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts, and n_chars brought up to date.

    Documents of which passages cover more than ``max_coverage`` of the words are left out whole.
    Documents without passages stay exactly as they are, null and empty texts among them.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) if len(s) else t for t, s in zip(texts, spans)], dtype="object")

    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    cleaned = (
        find_passages(docs, benchmark, window_words)
        .where(hit <= max_coverage * F.col("found.n_words"))
        .withColumn("clean", cut(F.col("row.text"), F.col("found.spans")))
    )
    changed = F.size("found.spans") > 0
    new = {"text": F.col("clean"), "n_chars": F.when(changed, F.length("clean")).otherwise(F.col("row.n_chars"))}
    kinds = dict(docs.dtypes)
    return cleaned.select(*(new.get(c, F.col("row")[c]).cast(kinds[c]).alias(c) for c in docs.columns))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of how many items."""
    found = find_passages(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "row.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
