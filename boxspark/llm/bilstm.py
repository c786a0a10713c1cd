"""A character-level bidirectional LSTM that scores every tag at each position.

Arrays are laid out as (time, direction, unit, sequence), so one time step for both directions over
a batch of sequences is a single matrix multiplication followed by operations on contiguous rows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """BiLSTM weights.

    ``gates`` maps (character embedding, hidden state, 1) to the input, forget and output gates and
    the candidate cell state. ``output`` maps each direction's (hidden state, 1) to the tag scores.
    The constant 1 is the bias input.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        n_tags: int,
        width: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> "Network":
        embedding = rng.normal(0, 0.5, (width, vocab_size))
        gates = rng.normal(
            0,
            (width + hidden_size) ** -0.5,
            (2, 4 * hidden_size, width + hidden_size + 1),
        )
        gates[:, :, -1] = 0
        # Vary the initial forget-gate bias so units retain state over different time scales.
        gates[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0, 1.5, hidden_size)
        output = rng.normal(0, 0.1, (2, n_tags, hidden_size + 1))
        return cls(
            *(weights.astype(np.float32) for weights in (embedding, gates, output))
        )

    def scores(self, char_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute (time, tag, sequence) scores from (time, sequence) character ids.

        Padding beyond ``lengths`` does not affect the scores at valid positions.
        """
        reverse_starts = set((len(char_ids) - lengths).tolist())
        inputs, activations, cell = self._blank(char_ids.shape[1])
        embeddings = self._vectors(char_ids)
        width = len(self.embedding)
        scores = np.zeros(
            (len(char_ids), self.output.shape[1], char_ids.shape[1]), np.float32
        )
        for t in range(len(char_ids)):
            if t in reverse_starts:
                reset_mask = lengths == len(char_ids) - t
                cell[1][:, reset_mask] = inputs[1, width:-1][:, reset_mask] = 0
            inputs[0, :width], inputs[1, :width] = embeddings[t], embeddings[~t]
            self._step(inputs, cell, activations, cell, inputs[:, width:-1])
            forward_scores, reverse_scores = self.output @ inputs[:, width:]
            scores[t] += forward_scores
            scores[~t] += reverse_scores
        return scores

    def differentiate(self, char_ids: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Return the scores and a backward function mapping score gradients to weight gradients."""
        steps, width = len(char_ids), len(self.embedding)
        inputs, activations, cells = (
            np.repeat(initial[None], steps + 1, axis=0)
            for initial in self._blank(char_ids.shape[1])
        )
        inputs[:-1, :, :width] = _stack_bidirectional(self._vectors(char_ids))
        for t in range(steps):
            hidden = inputs[t + 1, :, width:-1]
            self._step(inputs[t], cells[t], activations[t], cells[t + 1], hidden)
        direction_scores = self.output @ inputs[1:, :, width:]

        def backward(grad_scores: np.ndarray) -> Network:
            grad_scores = _stack_bidirectional(grad_scores)
            grad_from_scores = self.output[:, :, :-1].mT @ grad_scores
            input_gate, forget_gate, output_gate, candidate = np.split(
                activations[:-1], 4, axis=2
            )
            tanh_cell = np.tanh(cells[1:])
            dhidden_dcell = output_gate * (1 - tanh_cell**2)
            local_grads = [
                2 * input_gate * (1 - input_gate) * candidate,
                2 * forget_gate * (1 - forget_gate) * cells[:-1],
                2 * output_gate * (1 - output_gate) * tanh_cell,
                input_gate * (1 - candidate**2),
            ]
            grad_gates = np.concatenate(local_grads, axis=2)
            grad_inputs = np.zeros_like(inputs)
            grad_cell = np.zeros_like(cells[0])
            for t in reversed(range(steps)):
                grad_hidden = grad_from_scores[t] + grad_inputs[t + 1, :, width:-1]
                grad_cell += grad_hidden * dhidden_dcell[t]
                grad_gates[t] *= np.concatenate(
                    [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
                )
                np.matmul(self.gates.mT, grad_gates[t], out=grad_inputs[t])
                grad_cell *= forget_gate[t]
            grad_vectors = grad_inputs[:-1, 0, :width] + grad_inputs[-2::-1, 1, :width]
            grad_embedding = [
                np.bincount(
                    char_ids.ravel(),
                    grad_vectors[:, unit].ravel(),
                    self.embedding.shape[1],
                )
                for unit in range(width)
            ]
            return Network(
                np.array(grad_embedding, np.float32),
                (grad_gates @ inputs[:-1].mT).sum(axis=0),
                (grad_scores @ inputs[1:, :, width:].mT).sum(axis=0),
            )

        return direction_scores[:, 0] + direction_scores[::-1, 1], backward

    def _vectors(self, char_ids: np.ndarray) -> np.ndarray:
        return self.embedding.T.copy().take(char_ids, axis=0).mT

    def _blank(self, batch_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Allocate the initial input, activation and cell state buffers."""
        _, gate_size, input_size = self.gates.shape
        buffers = [
            np.zeros((2, size, batch_size), np.float32)
            for size in (input_size, gate_size, gate_size // 4)
        ]
        buffers[0][:, -1] = 1
        return tuple(buffers)

    def _step(self, inputs, prev_cell, activations, cell, hidden) -> None:
        """Run one LSTM step, updating ``activations``, ``cell`` and ``hidden`` in place.

        The gates use (1 + tanh) / 2 as their sigmoid activation.
        """
        size = cell.shape[1]
        np.tanh(np.matmul(self.gates, inputs, out=activations), out=activations)
        gates = activations[:, : 3 * size]
        gates += 1
        gates *= 0.5
        np.multiply(prev_cell, gates[:, size : 2 * size], out=cell)
        cell += np.multiply(gates[:, :size], activations[:, 3 * size :], out=hidden)
        np.tanh(cell, out=hidden)
        hidden *= gates[:, 2 * size :]


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)
