"""Near duplicates by MinHash against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from paylayers.llm.minhash import jaccard_groups, shingle_duplicates
from paylayers.llm.odd_sketch import expected_ones, shingle_set, sketch


def plain_groups(rows, width):
    """{doc_id: (set size, smallest doc_id reachable)} of rows (doc_id, text) with distinct ids."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        n = max(1, len(words) - width + 1) if words else 0
        sets[doc_id] = {b" ".join(words[i : i + width]) for i in range(n)}
    group = {i: i for i in sets}
    links = [
        (a, b) for a, b in combinations(sorted(sets), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, words, width):
    """Made-up families of texts: exact copies, near copies at all distances, and chains of them."""
    rng = random.Random(width)
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "one  two\tthree", "x " * 50_000, "x " * 60_000]
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([8, 60, 400]))
        for _ in range(14):
            texts.append(" ".join(text))
            if rng.random() < 0.7:
                for _ in range(max(1, len(text) // 100)):
                    text = [*text]
                    text[rng.randrange(len(text))] = rng.choice(words).upper()
    rows = list(enumerate(texts, start=5))
    docs = spark.createDataFrame([(i, t, 1, "c") for i, t in rows], "doc_id long, text string, n_shingles int, bucket string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups(docs.repartition(5), width).collect()}
    expected = plain_groups(rows, width)
    assert found == expected
    assert len({c for _, c in expected.values()}) < len(rows) - 20


def test_a_large_group_without_a_common_centre_stays_one(spark, words):
    """Made-up chain: each text resembles only its neighbours, and all share many buckets."""
    rng = random.Random(8)
    text = rng.choices(words, k=120)
    rows = []
    for i in range(300):
        text = [*text[2:], *rng.choices(words, k=2)]
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r["doc_id"], r["component_id"]) for r in jaccard_groups(docs, 4).collect()} == {
        (i, c) for i, (_, c) in plain_groups(rows, 4).items()
    }


def test_rows_without_id_and_repeated_rows(spark):
    text = "the same words in the same order here"
    rows = [(4, text), (4, text), (9, text.upper()), (None, text), (None, "words that nothing else has at all"), (None, None)]
    found = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4).select("doc_id", "component_id")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(4, 4), (4, 4), (9, 4), (None, 4), (None, None), (None, None)], key=str
    )


def test_empty_table(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_stored_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    found = shingle_duplicates(spark, small).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_groups(docs, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_sketches_tell_how_similar_sets_are():
    rng = np.random.default_rng(1)
    for similarity in (0.5, 0.8, 0.95):
        ones = []
        for trial in range(200):
            union = [(b"%d" % n,) for n in rng.integers(0, 1 << 60, 1000)]
            common = int(1000 * similarity)
            middle = common + (1000 - common) // 2
            a, b = set(union[:middle]), set(union[:common] + union[middle:])
            ones.append(int(np.bitwise_count((sketch(a)[2] ^ sketch(b)[2]).view(np.uint64)).sum()))
        assert abs(np.mean(ones) - expected_ones(similarity)) < 3
        assert max(ones) < expected_ones(similarity, deviations=5)


def test_shingles_split_only_at_ascii_white_space():
    assert shingle_set("A b É\x0bc".encode(), 1) == {("a b".encode(),), ("É".encode(),), (b"c",)}
