"""A character-level BiLSTM-CRF, with inference and training implemented in numpy.

The model follows Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging" (2015).
The batch dimension is the last axis of every array, so one time step in both directions, for
hundreds of sequences, is a matrix product and a few passes over contiguous memory.

The activations are hard (piecewise linear) sigmoid and tanh, which cost an eighth as much as the
smooth forms. The cell state is also clipped, so it cannot drift on long repetitive text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from erstwhile.llm import crf

_LEARNING_RATE = 0.01
_MOMENTUM, _SQUARE_DECAY = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0
_STEPS_PER_BLOCK = 8


@dataclass(frozen=True)
class Network:
    """BiLSTM-CRF parameters. Per-direction weights store the forward direction first.

    Attributes:
        embedding: The embedding matrix, with one column per symbol.
        gates: Maps the previous hidden state, a symbol's embedding and a bias term to the input,
            forget and output gates, in [0, 1], and the candidate cell state, in [-1, 1].
        emission: Maps each direction's hidden state to tag scores, to which ``bias`` is added.
        transitions: The CRF transition scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, symbols: int, features: int, hidden: int, tags: int, seed: int = 0
    ) -> Network:
        rng = np.random.default_rng(seed)
        gates = rng.normal(0, 0.1, (2, 4 * hidden, hidden + features + 1))
        gates[:, :, -1] = np.repeat([0.5, 0.75, 0.5, 0.0], hidden)
        weights = (
            rng.normal(0, 1, (features, symbols)),
            gates,
            rng.normal(0, 0.1, (2, tags, hidden)),
            np.where(np.arange(tags)[:, None] == crf.OUTSIDE_TAG, 2.0, 0.0),
            np.zeros((tags, tags)),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.gates, self.emission, self.bias, self.transitions

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return (positions, tags, sequences) tag scores for (positions, sequences) symbols.

        Scores are relative to the outside tag. Time steps are processed in small blocks so that
        the hidden states are still in the CPU cache when they are projected to scores.
        """
        bidir_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        state = self._start(symbols)
        emission = self.emission - self.emission[:, [crf.OUTSIDE_TAG]]
        scores = np.empty(
            (len(symbols), len(self.bias), symbols.shape[1]), self.bias.dtype
        )
        scores[:] = self.bias - self.bias[crf.OUTSIDE_TAG]
        for start in range(0, len(symbols), _STEPS_PER_BLOCK):
            steps = slice(start, start + _STEPS_PER_BLOCK)
            logits = (
                emission
                @ self._unrolled(bidir_symbols[steps], state)[
                    1:, :, : emission.shape[2]
                ]
            )
            scores[steps] += logits[:, 0]
            scores[::-1][steps] += logits[:, 1]
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Network]:
        """Compute the negative log likelihood of ``tags`` and backpropagate its gradients."""
        hidden, tape = self.emission.shape[2], []
        bidir_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        inputs = self._unrolled(bidir_symbols, self._start(symbols), tape)
        logits = self.emission @ inputs[1:, :, :hidden]
        scores = logits[:, 0] + logits[::-1, 1] + self.bias
        loss, d_scores, d_transitions = crf.loss_and_gradients(
            scores, self.transitions, tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(inputs.dtype)

        gates, cells = (np.stack(values).swapaxes(1, 2).copy() for values in zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        d_gates = np.concatenate([candidate, prev_cells, cells, input_gate], axis=2)
        d_gates *= (gates > np.repeat([0, 0, 0, -1], hidden)[:, None]) & (gates < 1)
        is_unclipped = np.abs(cells) < 1
        d_outputs = self.emission.mT @ d_scores
        d_inputs = np.zeros_like(inputs)
        d_cell = np.zeros_like(cells[0])
        for step in reversed(range(len(symbols))):
            d_hidden = d_outputs[step] + d_inputs[step + 1, :, :hidden]
            d_cell += d_hidden * output_gate[step]
            d_cell *= is_unclipped[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            np.matmul(self.gates.mT, d_gates[step], out=d_inputs[step])
            d_cell *= forget_gate[step]

        d_features = d_inputs[:-1, 0, hidden:-1] + d_inputs[:-1, 1, hidden:-1][::-1]
        d_embedding = [
            np.bincount(symbols.ravel(), d_feature.ravel(), self.embedding.shape[1])
            for d_feature in d_features.swapaxes(0, 1)
        ]
        return loss, Network(
            embedding=np.array(d_embedding),
            gates=(d_gates @ inputs[:-1].mT).sum(axis=0),
            emission=(d_scores @ inputs[1:, :, :hidden].mT).sum(axis=0),
            bias=d_scores[:, 0].sum(axis=(0, 2))[:, None],
            transitions=d_transitions,
        )

    def trained(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> Network:
        """Return a copy trained on ``steps`` (symbols, tags) batches with Adam and learning rate decay."""
        model = Network(*(param.copy() for param in self.weights))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.weights] for _ in range(2)
        )
        for step, (symbols, tags) in zip(range(1, steps + 1), batches):
            gradients = model.loss_and_gradients(symbols, tags)[1].weights
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            scale = 1 / max(symbols.shape[1], norm / _MAX_GRADIENT_NORM)
            learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / steps))
            learning_rate *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MOMENTUM**step)
            for param, gradient, m, v in zip(
                model.weights, gradients, first_moments, second_moments
            ):
                m += (1 - _MOMENTUM) * (scale * gradient - m)
                v += (1 - _SQUARE_DECAY) * (np.square(scale * gradient) - v)
                param -= learning_rate * m / (np.sqrt(v) + 1e-6)
        return model

    def _start(self, symbols: np.ndarray) -> np.ndarray:
        """Return the initial hidden and cell states, each shaped (units, directions, sequences)."""
        return np.zeros(
            (2, self.emission.shape[2], 2, symbols.shape[1]), self.gates.dtype
        )

    def _unrolled(
        self, bidir_symbols: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run the LSTM in both directions, updating ``state`` in place, and return each step's input.

        The result has shape (steps + 1, directions, inputs, sequences). Each input vector starts
        with the previous step's hidden state.
        """
        (num_steps, _, batch_size), (hidden_state, cell) = bidir_symbols.shape, state
        hidden = len(cell)
        inputs = np.empty(
            (self.gates.shape[2], num_steps + 1, 2, batch_size), state.dtype
        )
        inputs[:hidden, 0], inputs[-1] = hidden_state, 1
        indices = bidir_symbols.astype(np.intp)
        for row, feature in enumerate(self.embedding, hidden):
            feature.take(indices, mode="clip", out=inputs[row, :-1])

        step_inputs = inputs.transpose(1, 2, 0, 3)
        gates = np.empty((4 * hidden, 2, batch_size), state.dtype)
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            4, hidden, 2, batch_size
        )
        gates_by_direction = gates.swapaxes(0, 1)
        buffer = np.empty_like(cell)
        one = state.dtype.type(1)
        # Non-negative floats keep their order when viewed as integers, and integers clip faster.
        sigmoid_bits = gates[: 3 * hidden].view(f"i{state.itemsize}")
        zero_bits, one_bits = np.array([0, one], state.dtype).view(sigmoid_bits.dtype)
        for step in range(num_steps):
            np.matmul(self.gates, step_inputs[step], out=gates_by_direction)
            sigmoid_bits.clip(zero_bits, one_bits, out=sigmoid_bits)
            cell *= forget_gate
            cell += np.multiply(
                input_gate, candidate.clip(-one, one, out=candidate), out=buffer
            )
            np.multiply(output_gate, cell.clip(-one, one, out=cell), out=hidden_state)
            inputs[:hidden, step + 1] = hidden_state
            if tape is not None:
                tape.append((gates.copy(), cell.copy()))
        return step_inputs
