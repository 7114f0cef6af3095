"""A generative weak-supervision label model for correlated labelling functions of varying accuracy.

Votes are generated by a latent label. Given the label, each labelling function (LF) may also depend
on one other LF. These dependencies form a forest of the strongest conditional correlations, so LFs
that fire together for reasons unrelated to the label are not double-counted. Expectation
maximization (EM) learns the forest and all probabilities from the counts of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 50
_PSEUDO_COUNT = 0.1

# Weaker dependencies are dropped because they would explain away agreement that signals the label.
_MIN_CORRELATION = 0.4

# With weak initial estimates all accurate LFs look correlated, so EM first assumes independence.
_INDEPENDENT_ITERATIONS = 5


@dataclass(frozen=True)
class LabelModel:
    """Label model in which ``fires[lf, label, parent_vote]`` is the probability that an LF fires.

    An independent LF is its own parent. ``joint[label, a, vote_a, b, vote_b]`` holds the expected
    pairwise counts from which the parameters were estimated.
    """

    prior: float
    parents: np.ndarray
    fires: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        posteriors: np.ndarray,
    ) -> LabelModel:
        """Run EM on the patterns in ``votes`` and their ``counts``, from initial ``posteriors``.

        ``labels`` is NaN for a pattern of unlabelled rows. Known labels stay fixed.
        """
        for iteration in range(_ITERATIONS):
            positive_probs = np.where(np.isnan(labels), posteriors, labels)
            model = cls._estimate(
                votes, counts, positive_probs, iteration >= _INDEPENDENT_ITERATIONS
            )
            posteriors = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of votes."""
        fire_probs = self.fires[np.arange(len(self.parents)), :, votes[:, self.parents]]
        log_likelihoods = np.log(
            np.where(votes[:, :, None], fire_probs, 1 - fire_probs)
        ).sum(axis=1)
        log_odds = (
            log_likelihoods[:, 1]
            - log_likelihoods[:, 0]
            + np.log(self.prior / (1 - self.prior))
        )
        return (1 + np.tanh(log_odds / 2)) / 2

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the probability that it is correct when it fires."""
        fire_counts = np.einsum("yaa->ya", self.joint[:, :, 1, :, 1])
        return fire_counts[1] / fire_counts.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise LF correlations, conditioned on the label."""
        return _correlation_matrix(self.joint)

    @classmethod
    def _estimate(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        positive_probs: np.ndarray,
        learn_dependencies: bool,
    ) -> LabelModel:
        num_lfs = votes.shape[1]
        one_hot = np.stack([1 - votes, votes], axis=-1).reshape(len(votes), 2 * num_lfs)
        weights = counts * np.stack([1 - positive_probs, positive_probs])
        joint = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
        joint = joint.reshape(2, num_lfs, 2, num_lfs, 2) + _PSEUDO_COUNT
        parents = _max_spanning_forest(
            np.abs(_correlation_matrix(joint)) * learn_dependencies
        )

        lf_idx = np.arange(num_lfs)
        parent_joint = joint[:, lf_idx, :, parents, :]
        is_root = parents == lf_idx
        parent_joint[is_root] = parent_joint[is_root].sum(axis=-1, keepdims=True)
        prior = (weights[1].sum() + _PSEUDO_COUNT) / (counts.sum() + 2 * _PSEUDO_COUNT)
        return cls(
            prior, parents, parent_joint[:, :, 1] / parent_joint.sum(axis=2), joint
        )


def _correlation_matrix(joint: np.ndarray) -> np.ndarray:
    fire_counts = joint[:, :, 1].sum(axis=-1)
    expected = fire_counts * fire_counts.transpose(0, 2, 1) / joint.sum(axis=(2, 4))
    covariance = (joint[:, :, 1, :, 1] - expected).sum(axis=0)
    # Add 1 to the variance to avoid spurious correlations between LFs that rarely fire.
    std = np.sqrt((fire_counts - expected).sum(axis=0).diagonal() + 1)
    return covariance / np.outer(std, std)


def _max_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, dropping weak edges."""
    parents = np.arange(len(edge_weights))
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        in_tree[child] = True
        if edge_weights[parent, child] >= _MIN_CORRELATION:
            parents[child] = parent
    return parents
