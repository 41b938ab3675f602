"""Factorisation machine over hashed, categorical document features.

Every document is a set of feature buckets. Its score is

    w0 + sum(w_i) + 1/2 * sum_f((sum(v_if))^2 - sum(v_if^2))

so all pairwise interactions cost one pass over the features. Only a bounded, hash-chosen sample
of the labelled documents is brought to the driver to fit the model; all documents are scored on
the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylayers.llm.batches import limit_batches

HELD_OUT_FOLDS = 5


@dataclass
class FactorizationMachine:
    """A fitted model: ``slots`` maps a feature bucket to its row in the weights, 0 for unused."""

    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, buckets: np.ndarray) -> float:
        """Probability of label 1 for one document, given its distinct feature buckets."""
        rows = self.slots[buckets]
        rows = np.append(rows[rows > 0], 0)
        v = self.factors[rows]
        total = v.sum(axis=0)
        logit = self.weights[rows].sum() + 0.5 * (total @ total - (v * v).sum())
        return float(1.0 / (1.0 + np.exp(-np.clip(logit, -30, 30))))


def fit(
    documents: list[np.ndarray],
    labels: np.ndarray,
    n_buckets: int,
    n_features: int = 4096,
    rank: int = 8,
    epochs: int = 20,
    batch: int = 256,
    rate: float = 0.02,
    decay: float = 2e-3,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit on documents given as arrays of distinct buckets below ``n_buckets``.

    Up to ``n_features`` buckets that tell the labels apart best get weights: those in at least
    three documents whose chi-square is above what the best of as many random buckets would reach.
    Row 0 of the weights is the intercept. Without any documents the model answers 0.5.
    """
    labels = np.asarray(labels, dtype=np.float64)
    sizes = np.array([len(d) for d in documents], dtype=np.int64)
    flat = np.concatenate(documents) if documents else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(documents)), sizes)

    seen = np.bincount(flat, minlength=n_buckets).astype(np.float64)
    positive = np.bincount(flat, weights=labels[owner], minlength=n_buckets)
    share = labels.mean() if len(labels) else 0.5
    gain = (positive - seen * share) ** 2 / np.maximum(seen * share * (1 - share), 1e-9)
    gain[seen < 3] = 0
    by_chance = 2 * np.log(max(2, np.count_nonzero(seen >= 3)))
    chosen = np.argsort(-gain, kind="stable")[:n_features]
    chosen = chosen[gain[chosen] > by_chance]
    slots = np.zeros(n_buckets, dtype=np.int32)
    slots[chosen] = np.arange(1, len(chosen) + 1)

    width = len(chosen) + 1
    rng = np.random.default_rng(seed)
    theta = np.concatenate([np.zeros((width, 1)), rng.normal(0, 0.01, (width, rank))], axis=1)
    theta[0, 0] = np.log(max(share, 1e-3) / max(1 - share, 1e-3))
    rows = [np.append(r[r > 0], 0) for r in (slots[d] for d in documents)]
    first, second, step = np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            part = order[start : start + batch]
            lengths = np.array([len(rows[i]) for i in part])
            ids = np.concatenate([rows[i] for i in part])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            picked = theta[ids]
            sums = np.add.reduceat(picked, starts)
            squares = np.add.reduceat(picked[:, 1:] ** 2, starts)
            logit = sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[part]) / len(part)
            spread = np.repeat(error, lengths)
            pull = np.repeat(sums, lengths, axis=0) - picked
            pull[:, 0] = 1
            grad = np.stack(
                [np.bincount(ids, weights=spread * pull[:, c], minlength=width) for c in range(rank + 1)], axis=1
            )
            grad[1:] += decay * theta[1:] / 10
            step += 1
            first = 0.9 * first + 0.1 * grad
            second = 0.999 * second + 0.001 * grad * grad
            theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(slots, theta[:, 0].copy(), theta[:, 1:].copy())


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(True))


def labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    buckets: Callable[..., np.ndarray],
    inputs: list[str],
    sample_rows: int = 12_000,
) -> DataFrame:
    """id, label and feature buckets of at most ``sample_rows`` labelled documents that aren't held out.

    ``buckets`` turns the values of the ``inputs`` columns into feature buckets. The sample is
    the labelled rows with the smallest hashes, so it doesn't depend on the partitioning. Rows
    without id or label are left out; an id labelled twice counts with its larger label, and of
    several documents with one id a single one counts. A row holds each bucket once, whatever the
    length of its text.
    """
    limit_batches(docs.sparkSession)
    sample = (
        labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("id")))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [buckets(*values).astype(np.int32).tobytes() for values in zip(*(pdf[c] for c in inputs))]
            yield pd.DataFrame({"id": pdf["id"], "label": pdf["label"], "buckets": rows})

    # The sample has a fixed bound of sample_rows narrow rows, so it is broadcast.
    return (
        docs.select(F.col("doc_id").alias("id"), *inputs)
        .join(F.broadcast(sample), "id")
        .mapInPandas(encode, "id long, label int, buckets binary")
        .groupBy("id", "label")
        .agg(F.min("buckets").alias("buckets"))
    )


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    buckets: Callable[..., np.ndarray],
    inputs: list[str],
    n_buckets: int,
    sample_rows: int = 12_000,
) -> FactorizationMachine:
    """Fit on the ``labelled_features`` of at most ``sample_rows`` documents."""
    rows = labelled_features(docs, labels, label, buckets, inputs, sample_rows).toPandas().sort_values("id")
    return fit([np.frombuffer(b, np.int32) for b in rows["buckets"]], rows["label"].to_numpy(), n_buckets)


def probability_column(
    model: FactorizationMachine, buckets: Callable[..., np.ndarray], *inputs: Column
) -> Column:
    """The model's probability of label 1 as a column over the ``inputs``; never null."""

    @F.pandas_udf("double")
    def probability(*columns: pd.Series) -> pd.Series:
        return pd.Series([model.probability(buckets(*values)) for values in zip(*columns)], dtype="float64")

    return probability(*inputs)
