"""Logistic regression on hashed text features, trained on a bounded sample of labelled documents."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depadopt.llm.words import text_blocks

FEATURE_BITS = 18


class FollowTheRegularisedLeader:
    """Per-coordinate follow-the-regularised-leader updates of a sparse weight vector.

    The weights follow from two sums per feature (adjusted gradients ``z`` and
    squared gradients ``n``); the L1 term keeps weights of rare features at exactly zero.
    """

    def __init__(self, size: int, rate: float = 0.1, l1: float = 1.0, l2: float = 1.0) -> None:
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[features]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.n[features])) / self.rate + self.l2)

    def step(self, features: np.ndarray, gradient: float, weights: np.ndarray) -> None:
        """One update with the same gradient for every present (distinct) feature."""
        n = self.n[features]
        grown = n + gradient * gradient
        self.z[features] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * weights
        self.n[features] = grown


@dataclass(frozen=True)
class LinearModel:
    """Weights and offset; a score is the logistic function of their sum over a text's features."""

    weights: np.ndarray
    offset: float

    def score(self, features: np.ndarray) -> float:
        at = float(self.weights[features].sum(dtype=np.float64)) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, at))))


def best_cut(sums: np.ndarray, labels: np.ndarray) -> float:
    """The value that parts label 1 (above) from label 0 with the fewest errors."""
    order = np.argsort(sums, kind="stable")
    ones = labels[order] == 1
    if not ones.any() or ones.all():
        return 0.0
    gain = np.concatenate(([0], np.cumsum(np.where(ones, -1, 1))))
    best = np.flatnonzero(gain == gain.max())
    edges = np.concatenate(([sums[order][0] - 1], sums[order], [sums[order][-1] + 1]))
    cuts = (edges[best] + edges[best + 1]) / 2
    return float(cuts[len(cuts) // 2])


def train(examples: list[tuple[np.ndarray, int, list[tuple[np.ndarray, np.ndarray]]]], decision: float, epochs: int = 3,
          consistency: float = 0.0, rate: float = 0.1, l1: float = 1.0) -> LinearModel:
    """Fit a model whose scores part the labels at ``decision``.

    An example is (features, label, counterfactuals), and each of these is the
    features that it lacks and those that it has instead. After
    each label update, ``consistency`` times the squared difference between the
    sums of a text and of each counterfactual is reduced too. Every
    fifth example stays out of the updates and calibrates the offset. Without
    examples every text scores just below ``decision``.
    """
    learner = FollowTheRegularisedLeader(1 << FEATURE_BITS, rate, l1)
    held = np.arange(len(examples)) % 5 == 4
    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(~held)):
            present, label, others = examples[i]
            weights = learner.weights(present)
            chance = 1 / (1 + math.exp(-max(-30.0, min(30.0, float(weights.sum())))))
            learner.step(present, chance - label, weights)
            for gone, come in others if consistency else ():
                ours, theirs = learner.weights(gone), learner.weights(come)
                change = 2 * consistency * float(ours.sum() - theirs.sum())
                learner.step(gone, change, ours)
                learner.step(come, -change, theirs)
    weights = learner.weights().astype(np.float32)
    level = math.log(decision / (1 - decision))
    if not held.any():
        return LinearModel(weights, level - 1e-6)
    sums = np.array([float(weights[examples[i][0]].sum()) for i in np.flatnonzero(held)])
    return LinearModel(weights, level - best_cut(sums, np.array([examples[i][1] for i in np.flatnonzero(held)])))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, label, text) of at most ``max_rows`` labelled documents, spread evenly by a hash of the id.

    Only ids and labels of the sample are broadcast, so the bound also bounds
    the broadcast; texts are read in place and not shuffled.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")


def score_column(text: Column, features: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
                 model: LinearModel) -> Column:
    """Score of every text, computed in Arrow batches; NULL scores like an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = [model.score(f) for _, _, data, offsets in text_blocks(texts) for f in features(data, offsets)]
        return pa.array(out, pa.float64())

    return scored(text)


def feature_column(text: Column, features: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]) -> Column:
    """Hashed features of every text as an array of distinct integers."""

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        out = [f for _, _, data, offsets in text_blocks(texts) for f in features(data, offsets)]
        offsets = np.concatenate(([0], np.cumsum([len(f) for f in out], dtype=np.int64))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*out, np.empty(0, np.int32)])))

    return hashed(text)


def distinct_features(codes: list[np.ndarray]) -> np.ndarray:
    """Feature numbers of a text from the 64-bit codes it holds."""
    return np.unique((np.concatenate(codes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
