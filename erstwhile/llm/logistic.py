"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal with elastic-net penalties (McMahan et al., "Ad Click Prediction: a
View from the Trenches", 2013). Examples are hash-partitioned into shards by content. In each epoch,
every shard trains from the same shared state and the resulting states are averaged, so the result
is independent of row order and cluster size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.arrays import from_list_array
from erstwhile.llm.cluster import (
    MATRIX_ROWS_SCHEMA,
    sum_partial_matrices,
    to_matrix_rows,
    num_partitions_for,
    share,
)
from erstwhile.llm.tfidf import SparseRows

_EXAMPLES_PER_SHARD = 2500
_MINIBATCH_SIZE = 16
_TEMPERATURE_BOUNDS = (1 / 64, 64.0)


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. ``l1`` sets small weights to exactly zero, and ``l2`` shrinks the rest.

    In each epoch, a shard makes as many passes over its examples as needed to reach ``min_steps``.
    """

    rate: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    damping: float = 0.1
    epochs: int = 2
    min_steps: int = 150

    def fit(self, examples: DataFrame, features: int, classes: int) -> np.ndarray:
        """Train on ``terms``, ``weights`` and ``target``, and return one row of weights per feature.

        ``target`` holds the probability of each class. With no examples, all weights are zero.
        """
        num_examples = examples.count()
        state = np.zeros((features, 2 * classes))
        examples = examples.select("terms", "weights", "target")
        examples = examples.withColumn("turn", F.xxhash64("terms", "weights"))
        shard = F.pmod(
            "turn", F.lit(num_partitions_for(num_examples, _EXAMPLES_PER_SHARD))
        )
        for _ in range(self.epochs if num_examples else 0):
            state = state + self._epoch(
                examples.withColumn("shard", shard), state, num_examples
            )
        return self._leader(state)

    def _epoch(
        self, examples: DataFrame, state: np.ndarray, num_examples: int
    ) -> np.ndarray:
        """Run one epoch and return the mean state delta across shards, weighted by shard size."""
        broadcast_state = share(examples.sparkSession, state)

        def train_shard(shard: pa.Table) -> pa.Table:
            local_state = broadcast_state.value.copy()
            minibatches = shard.sort_by("turn").to_batches(_MINIBATCH_SIZE)
            for minibatch in minibatches * num_partitions_for(
                self.min_steps, len(minibatches)
            ):
                self._learn(local_state, minibatch)
            delta = (local_state - broadcast_state.value) * (
                shard.num_rows / num_examples
            )
            return pa.Table.from_batches([to_matrix_rows(delta)])

        shard_deltas = examples.groupBy("shard").applyInArrow(
            train_shard, MATRIX_ROWS_SCHEMA
        )
        delta = sum_partial_matrices(shard_deltas, state.shape)
        broadcast_state.destroy()
        return delta

    def _learn(self, state: np.ndarray, minibatch: pa.RecordBatch) -> None:
        offsets, terms = from_list_array(minibatch["terms"])
        active, terms = np.unique(terms, return_inverse=True)
        inputs = SparseRows(
            offsets, terms, from_list_array(minibatch["weights"])[1]
        ).to_dense(len(active))
        targets = from_list_array(minibatch["target"])[1].reshape(
            minibatch.num_rows, -1
        )
        weights = self._leader(state[active])
        gradient = inputs.T @ (softmax(inputs @ weights) - targets)
        _, grad_sq_sum = np.hsplit(state[active], 2)
        sigma = (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)) / self.rate
        state[active] += np.hstack([gradient - sigma * weights, gradient**2])

    def _leader(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the accumulated linearised loss plus the penalties."""
        grad_sum, grad_sq_sum = np.hsplit(state, 2)
        soft_thresholded = np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0)
        return -soft_thresholded / (
            (self.damping + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that best calibrates the held-out logits, or 1 if there are none.

    Targets are Laplace-smoothed, since perfect predictions would drive the temperature to zero.
    """
    num_examples, num_classes = targets.shape
    if not num_examples:
        return 1.0
    targets = (num_examples * targets + 1) / (num_examples + num_classes)
    low, high = _TEMPERATURE_BOUNDS
    # The loss is convex in the inverse temperature, so bisect on the sign of its derivative.
    while high / low > 1.0001:
        mid = np.sqrt(low * high)
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(np.sqrt(low * high))
