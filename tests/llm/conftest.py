"""Tables with null, empty, repeated and very long rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int, score double"


@pytest.fixture(scope="session")
def words():
    return [a + b for a in ("ka", "lo", "mi", "nu", "É", "za") for b in ("ra", "Te", "so", "ß", "vin", "7")]


@pytest.fixture(scope="session")
def odd_docs(spark, words):
    """Made-up documents; the extra column ``score`` is named like a result."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    texts += texts[:20] + [t + " extra" for t in texts[20:40]] + [None, None, "", "  \n", "one", "ONE", "x " * 70_000]
    rows = [(i, t, "en", f"s{i % 3}" if i % 10 else None, len(t or ""), 0.5) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (7, "other text for a known id", None, None, None, None), (None, "no id", "en", "s1", 5, 0.1)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5).cache()
