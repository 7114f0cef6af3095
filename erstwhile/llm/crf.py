"""A linear-chain conditional random field (CRF) over BIO tags.

Tag 0 is outside any span, tag ``2k + 1`` begins a span of type ``k`` and ``2k + 2`` continues it.
Emission scores have shape (positions, tags, sequences), and ``transitions[a, b]`` scores tag ``b``
following ``a``. A sequence may start with any tag, since a window may begin mid-span.
"""

from __future__ import annotations

import numpy as np

OUTSIDE_TAG = 0


def tag_count(num_kinds: int) -> int:
    return 2 * num_kinds + 1


def mask_invalid_transitions(transitions: np.ndarray) -> np.ndarray:
    """Set transitions into an inside tag to -inf unless they continue a span of the same type."""
    prev_tag, next_tag = np.indices(transitions.shape)
    is_inside = (next_tag > OUTSIDE_TAG) & (next_tag % 2 == 0)
    return np.where(
        is_inside & (prev_tag != next_tag) & (prev_tag != next_tag - 1),
        -np.inf,
        transitions,
    )


def loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its score and transition gradients."""
    scores = scores.astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(mask_invalid_transitions(transitions).astype(np.float64))
    forward = exp_scores.copy()
    scales = np.empty_like(exp_scores[:, :1])
    for pos in range(len(scores)):
        if pos:
            forward[pos] *= exp_transitions.T @ forward[pos - 1]
        scales[pos] = forward[pos].sum(axis=0)
        forward[pos] /= scales[pos]
    backward = np.ones_like(exp_scores)
    weighted_backward = exp_scores / scales
    for pos in range(len(scores) - 1, 0, -1):
        weighted_backward[pos] *= backward[pos]
        backward[pos - 1] = exp_transitions @ weighted_backward[pos]

    one_hot = tags[:, None] == np.arange(len(exp_transitions))[:, None]
    observed_counts = np.zeros_like(exp_transitions)
    np.add.at(observed_counts, (tags[:-1], tags[1:]), 1)
    expected_counts = exp_transitions * (forward[:-1] @ weighted_backward[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scales).sum()
        - scores[one_hot].sum()
        - (observed_counts * transitions).sum()
    )
    return float(loss), forward * backward - one_hot, expected_counts - observed_counts


def decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag paths, shaped (positions, sequences). The outside tag must score 0."""
    transitions = (
        mask_invalid_transitions(transitions) - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    )
    candidates = np.flatnonzero(_max_span_gains(scores, transitions) > 0)
    tags = np.full((len(scores), scores.shape[2]), OUTSIDE_TAG, np.int16)
    if len(candidates):
        tags[:, candidates] = _viterbi(np.take(scores, candidates, axis=2), transitions)
    return tags


def _max_span_gains(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a per-sequence upper bound on the score one span can add, whatever its neighbours.

    If no span has a positive gain, the best path is all outside tags and Viterbi can be skipped.
    """
    begin_tags = np.arange(1, len(transitions), 2)[:, None]
    entry_scores = transitions[OUTSIDE_TAG, begin_tags]
    to_next_span = (transitions[:, 1::2] - transitions[OUTSIDE_TAG, 1::2]).max(axis=1)
    exit_scores = np.maximum(transitions[:, OUTSIDE_TAG], to_next_span)
    shape = len(begin_tags), scores.shape[2]
    begin_to_inside, inside_to_inside = (
        np.full(shape, transitions[tag, begin_tags + 1])
        for tag in (begin_tags, begin_tags + 1)
    )
    begin_scores = scores[:, 1::2] + entry_scores
    inside_scores = scores[:, 2::2]
    begin_scores[0] = scores[0, 1::2]
    inside_gain = inside_scores[0].copy()
    best_inside_gain = inside_scores[0].copy()
    for begin_score, inside_score in zip(begin_scores, inside_scores[1:]):
        inside_gain += inside_to_inside
        np.maximum(inside_gain, begin_score + begin_to_inside, out=inside_gain)
        inside_gain += inside_score
        np.maximum(best_inside_gain, inside_gain, out=best_inside_gain)
    closed_span_gains = (
        begin_scores.max(axis=0) + exit_scores[begin_tags],
        best_inside_gain + exit_scores[begin_tags + 1],
    )
    return np.max([*closed_span_gains, begin_scores[-1], inside_gain], axis=(0, 1))


def _viterbi(trellis: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    for pos in range(1, len(trellis)):
        trellis[pos] += (trellis[pos - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = [trellis[-1].argmax(axis=0)]
    for prev_scores in trellis[-2::-1]:
        tags.append((prev_scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.stack(tags[: len(trellis)][::-1])
