"""A hidden Markov model over integer symbols, vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from erstwhile.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_SELF_TRANSITION_PROB = 0.9
_PSEUDO_COUNT = 1.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``start[state]``, ``transition[state, next]``, ``emission[state, symbol]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, unigram: np.ndarray, num_states: int, seed: int = 0
    ) -> HiddenMarkovModel:
        """Initialize sticky states whose emissions are random perturbations of ``unigram``."""
        noise = np.random.default_rng(seed).lognormal(size=(num_states, len(unigram)))
        transition = (
            _SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states), transition, _normalize(unigram * noise)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, unigram: np.ndarray) -> HiddenMarkovModel:
        """Run the M-step on summed ``expected_counts``.

        Each symbol's ``unigram`` probability is split across states in proportion to its counts.
        For rare symbols, the split is smoothed towards the overall state frequencies.
        """
        emission_counts, transition_counts, start_counts = np.split(
            counts, [len(unigram), len(counts) - 1]
        )
        state_priors = _normalize(emission_counts.sum(axis=0) + _PSEUDO_COUNT)
        emission = (
            _normalize(emission_counts + _PSEUDO_COUNT * state_priors).T * unigram
        )
        smoothed = (
            start_counts[0] + _PSEUDO_COUNT,
            transition_counts + _PSEUDO_COUNT,
            emission,
        )
        return cls(*(np.ascontiguousarray(_normalize(weights)) for weights in smoothed))

    @property
    def counts_shape(self) -> tuple[int, int]:
        num_states, num_symbols = self.emission.shape
        return num_symbols + num_states + 1, num_states

    def expected_counts(self, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step using the scaled forward-backward algorithm.

        The result has one column per state. Its rows are the emission counts (one per symbol),
        the transition counts (one per previous state) and the start counts.
        """
        positions, state_probs, transition_counts = self.posteriors(offsets, symbols)
        symbols = symbols[positions].astype(np.intp)
        emission_counts = [
            np.bincount(symbols, probs, self.emission.shape[1]) for probs in state_probs
        ]
        start_counts = state_probs[:, : len(offsets) - 1].sum(axis=1)
        return np.vstack(
            [np.column_stack(emission_counts), transition_counts, start_counts]
        )

    def posteriors(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return positions in ``symbols``, their state posteriors and expected transition counts."""
        order, batch_sizes = _sort_by_length_desc(offsets)
        step_offsets = lengths_to_offsets(batch_sizes)
        positions = offsets[order][
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + offsets_to_row_indices(step_offsets)
        transition = self.transition.astype(np.float32)
        likelihoods = self.emission.astype(np.float32).take(
            symbols[positions].astype(np.intp), axis=1
        )
        step_slices = [
            slice(low, high)
            for low, high in zip(step_offsets.tolist(), step_offsets[1:].tolist())
        ]

        state_probs = np.empty_like(likelihoods)
        predicted = self.start.astype(np.float32)[:, None]
        for step_slice, batch_size in zip(step_slices, batch_sizes):
            joint = predicted[:, :batch_size] * likelihoods[:, step_slice]
            scale = 1 / joint.sum(axis=0)
            state_probs[:, step_slice] = joint * scale
            likelihoods[:, step_slice] *= scale
            predicted = transition.T @ state_probs[:, step_slice]

        transition_weights = np.zeros_like(self.transition)
        backward = np.ones((len(transition), len(order)), np.float32)
        for step in range(len(step_slices) - 1, -1, -1):
            batch_size = batch_sizes[step]
            state_probs[:, step_slices[step]] *= backward[:, :batch_size]
            if step:
                weighted_backward = (
                    likelihoods[:, step_slices[step]] * backward[:, :batch_size]
                )
                transition_weights += (
                    state_probs[:, step_slices[step - 1]][:, :batch_size]
                    @ weighted_backward.T
                )
                backward[:, :batch_size] = transition @ weighted_backward
        return positions, state_probs, transition_weights * self.transition

    def log10_likelihoods(self, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, using the scaled forward algorithm."""
        order, batch_sizes = _sort_by_length_desc(offsets)
        starts = offsets[order]
        log_likelihoods = np.zeros(len(order))
        emission_by_symbol = np.ascontiguousarray(self.emission.T)
        ones = np.ones(len(self.start))
        predicted = self.start[None, :]
        for step, batch_size in enumerate(batch_sizes.tolist()):
            joint = emission_by_symbol.take(
                symbols.take(starts[:batch_size] + step), axis=0
            )
            joint *= predicted[:batch_size]
            scale = joint @ ones
            log_likelihoods[:batch_size] += np.log10(scale)
            predicted = joint @ self.transition
            predicted /= scale[:, None]
        return log_likelihoods[np.argsort(order)]


def _sort_by_length_desc(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sequence indices by descending length, and the number still active at each step."""
    lengths = np.diff(offsets)
    return (
        np.argsort(-lengths, kind="stable"),
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
