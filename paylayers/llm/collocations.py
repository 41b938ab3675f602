"""Phrases whose words occur together far more often than apart, for every language.

Each word starts one window: itself and the words that follow it in its piece of text, padded with
nulls. Only these longest windows are counted. A ROLLUP over their columns then sums them up to
their shorter prefixes, which gives the count of every shorter phrase.

Most words and short phrases are rare, and no frequent phrase contains a rare one. So earlier passes
mark which words may be frequent, then which phrases of two words and of three, and windows end
before the first rare one. That changes no count of a frequent phrase, but leaves few different windows to shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylayers.plans.common import stage

PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
# Frequent phrases are marked by single bits, 64 to a row, so their broadcast table has no more rows than this.
# Two phrases with one bit only let a window be longer than it needs to be.
MARK_ROWS = 1 << 20
JOB = "collocations"


def _lower_ascii(text: Column) -> Column:
    """Text with A-Z lower-cased and nothing else; ``lower`` does that faster where all is ASCII."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _slot(phrase_hash: Column) -> Column:
    return F.pmod(phrase_hash, F.lit(64 * MARK_ROWS))


def _row_and_bit(slot: Column) -> tuple[Column, Column]:
    """Where the table of marks holds a slot."""
    return F.shiftright(slot, 6), slot.bitwiseAND(63).cast("int")


def _marks(hashes: DataFrame) -> DataFrame:
    """The table of marks, row and bits, for the phrases whose ``hash`` is given."""
    row, bit = _row_and_bit(_slot(F.col("hash")))
    return hashes.select(row.alias("row"), bit.alias("bit")).groupBy("row").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))


def lead_windows(docs: DataFrame, width: int) -> DataFrame:
    """One row per word: lang, w1 (the word) and w2 to w<width>, the next words of its piece or null."""
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split("text", PIECE_ENDS)).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split(F.replace(_lower_ascii(F.col("piece")), F.lit("\t"), F.lit(" ")), " "), "").alias("words"))
    shifted = [F.slice("words", i, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in range(1, width + 1)]
    return words.select("lang", F.inline(F.arrays_zip(*shifted)).alias(*(f"w{i}" for i in range(1, width + 1))))


def _without_rare_ends(windows: DataFrame, width: int, frequent: dict[int, DataFrame]) -> DataFrame:
    """Windows with nulls from the first word on that ends a rare phrase of the sizes in ``frequent``.

    A word is judged by the longest such phrase that it ends within the window.
    """
    columns = [f"w{i}" for i in range(1, width + 1)]
    kept, goes_on = ["lang"], F.lit(True)
    for end in range(1, width + 1):
        size = max((n for n in frequent if n <= end), default=0)
        if size:
            # Null, and so not looked up, once the window has ended.
            slot = F.when(goes_on, _slot(F.xxhash64("lang", *columns[end - size : end])))
            windows = windows.withColumn(f"slot{end}", slot)
            row, bit = _row_and_bit(F.col(f"slot{end}"))
            marks = frequent[size].toDF(f"row{end}", f"bits{end}")
            windows = windows.join(F.broadcast(marks), row == F.col(f"row{end}"), "left")
            goes_on = goes_on & F.coalesce(F.bit_get(f"bits{end}", bit) == 1, F.lit(False))
        kept.append(F.when(goes_on, F.col(columns[end - 1])).alias(columns[end - 1]))
    return windows.select(*kept)


def phrase_counts(docs: DataFrame, width: int = 4, least: int = 30) -> DataFrame:
    """Occurrences of all phrases of up to ``width`` words that occur ``least`` times or more.

    Columns: lang, size (words in it), phrase (space-joined), f. The row of size 0 and phrase ''
    counts all words of a language, whatever their number.
    """
    columns = [f"w{i}" for i in range(1, width + 1)]
    frequent = {}
    for size in range(1, width):
        phrases = _without_rare_ends(lead_windows(docs, size), size, frequent).where(F.col(f"w{size}").isNotNull())
        counted = phrases.groupBy(F.xxhash64("lang", *columns[:size]).alias("hash")).count().where(F.col("count") >= least)
        frequent[size] = stage(_marks(counted), JOB)
    windows = _without_rare_ends(lead_windows(docs, width), width, frequent)
    longest = windows.groupBy("lang", *columns).count()
    prefixes = longest.rollup("lang", *columns).agg(F.sum("count").alias("f"), F.grouping_id().alias("summed"))
    words = F.array_compact(F.array(*columns))
    size = F.lit(width) - F.bit_count("summed")
    return prefixes.where(
        # The grand total has no language; windows shorter than their prefix are counted with it.
        (F.col("summed") < 1 << width) & (F.size(words) == size) & ((F.col("f") >= least) | (size == 0))
    ).select("lang", size.cast("int").alias("size"), F.array_join(words, " ").alias("phrase"), "f")


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, width: int = 4, least: int = 30, contained_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``width`` words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest cut, ``n`` all words of
    the language. The score is 2,000,000 a / (l + r), rounded down: a million if the parts never
    occur apart. A phrase inside a longer one that has ``contained_percent`` of its occurrences is
    left out. Ties go to the more frequent phrase, then to the first by its bytes. Null texts have
    no words, and a null language is called 'und'. Repeated rows count each time.
    """
    counts = stage(phrase_counts(docs, width, least), JOB)
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        _part(F.lit(1), F.col("cut")).alias("first"), _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"),
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Decimals, because the product can exceed 64 bits.
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div cast(l + r as decimal(19, 0))")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))

    longer = phrases.where("size > 2").select("lang", "size", "words", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inside = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start")).groupBy(
        "lang", _part(F.col("start"), F.col("length")).alias("phrase")
    ).agg(F.max("a").alias("longer"))
    is_part = F.expr(f"cast(100 as decimal(3, 0)) * cast(longer as decimal(19, 0)) >= cast({int(contained_percent)} as decimal(3, 0)) * cast(a as decimal(19, 0))")
    alone = weakest.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(is_part, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("w.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "w.l", "w.r", "n", F.col("w.score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
