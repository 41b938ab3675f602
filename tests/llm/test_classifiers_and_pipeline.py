"""Held-out accuracy of the classifiers, and the pipeline over tables with odd rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from paylayers.llm.factorization import FactorizationMachine, labelled_features
from paylayers.llm.quality import quality_scores
from paylayers.llm.toxicity import term_buckets, toxicity_scores


def test_score_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    slots = np.array([0, 1, 2, 0, 3, 4, 5])  # buckets 0 and 3 have no weights
    model = FactorizationMachine(slots, rng.normal(size=6), rng.normal(size=(6, 3)))
    for buckets in ([], [0], [4], [1, 2, 3, 5], [0, 1, 2, 3, 4, 5, 6]):
        rows = [0, *(slots[b] for b in buckets if slots[b])]
        logit = sum(model.weights[r] for r in rows) + sum(model.factors[a] @ model.factors[b] for a, b in combinations(rows, 2))
        assert model.probability(np.array(buckets, dtype=np.int64)) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_copies_of_a_labelled_document_are_one_row(spark):
    docs = spark.range(3000).selectExpr("id % 3 as doc_id", "if(id < 9, 'other words', 'a b a') as text")
    labels = spark.createDataFrame([(i, i % 2) for i in (0, 1, 2, 2, 9)] + [(None, 1), (2, None)], "doc_id long, toxic int")
    found = labelled_features(docs.repartition(7), labels, "toxic", term_buckets, ["text"]).collect()
    assert 0 < len(found) == len({r.id for r in found}) <= 3
    assert {bytes(r.buckets) for r in found} == {min(term_buckets(t).astype(np.int32).tobytes() for t in ("other words", "a b a"))}
    assert labelled_features(docs.limit(0), labels, "toxic", term_buckets, ["text"]).count() == 0


def held_out_accuracy(spark, scores, tables: str, label: str) -> float:
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = scores(spark, tables).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return sum(r[0] == r[1] for r in rows) / len(rows)


def test_held_out_accuracy(spark, data_root):
    assert held_out_accuracy(spark, toxicity_scores, f"{data_root}/sf0.1", "toxic") > 0.96
    assert held_out_accuracy(spark, quality_scores, f"{data_root}/sf0.1", "quality") > 0.97


def test_every_document_gets_a_score(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for scores in (toxicity_scores, quality_scores):
        found = scores(spark, odd)
        assert found.count() == docs.count()
        assert found.where("score is null or score < 0 or score > 1").count() == 0


def test_pipeline_ends_in_shards(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, odd)
    assert result.columns == [*docs.columns, "shard"]
    assert 0.5 * docs.count() < result.count() <= 4 * docs.count()
