"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from paylayers.llm.collocations import collocations, document_collocations


def plain_collocations(rows, least, top):
    """Rows (lang, rank, phrase, a, l, r, n, score) from (text, lang)."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    scored = []
    for (lang, *words), a in counts.items():
        if a < least or len(words) < 2:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        scored.append([lang, words, a, left, right, totals[lang], score])
    contained = {}
    for lang, words, a, *_ in scored:
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                contained[part] = max(a, contained.get(part, 0))
    alone = [s for s in scored if 100 * contained.get((s[0], *s[1]), 0) < 80 * s[2]]
    result = []
    for lang in totals:
        own = sorted((s for s in alone if s[0] == lang), key=lambda s: (-s[6], -s[2], " ".join(s[1]).encode()))
        result += [(lang, i, " ".join(s[1]), *s[2:]) for i, s in enumerate(own[:top], 1)]
    return sorted(result)


def found(df):
    return sorted(map(tuple, df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()))


@pytest.mark.parametrize("least, top", [(2, 2000), (5, 7)])
def test_equal_to_plain_counting(spark, words, least, top):
    """Made-up texts with repeated words, all separators, a missing language and a very long text."""
    rng = random.Random(least)
    rows = [(None, "en"), ("", "en"), (" \t ", None), ("...", "fr"), ("ab AB c É é ab", "fr"), ("ha " * 40_000, "fr")]
    for _ in range(300):
        chosen = [w for _ in range(rng.randint(1, 12)) for w in rng.choice([["New", "York", "City"], ["a", "a"], rng.choices(words, k=3)])]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for w in chosen)
        rows.append((text, rng.choice(["en", "en", "de", None])))
    rows += rows[10:20]
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, w1 string, count int")
    expected = plain_collocations(rows, least, top)
    assert found(collocations(docs.repartition(4), least=least, top=top)) == expected
    assert expected


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_stored_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("text", "lang").collect()
    assert found(document_collocations(spark, medium)) == plain_collocations(docs, 30, 2000)
