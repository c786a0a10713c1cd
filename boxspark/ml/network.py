"""Full-batch training of a neural network with one sigmoid hidden layer and a softmax output.

The loss and weight layout match Spark ML's multilayer perceptron, whose model is used for inference.
Spark's trainer is several times slower per pass on large data. The two agree up to rounding error,
which accumulates over hundreds of steps, so their final weights are similar but not identical.
"""

import math
from functools import partial

import numpy as np

from boxspark.ml.blocks import Vectors
from boxspark.ml.lbfgs import minimise

# Rows per stack. The loss is the cross-entropy averaged within each stack, then across stacks.
STACK_ROWS = 128

# A whole number of stacks, small enough for their activations to fit in the CPU cache.
_BLOCK_ROWS = 8 * STACK_ROWS


def fit_network(
    vectors: Vectors,
    layers: list[int],
    weights: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Train from the initial ``weights``. Each vector is a class label followed by the inputs."""
    with vectors.in_blocks_of(_BLOCK_ROWS).evened_out().map(_stack_block) as blocks:

        def objective(trial_weights: np.ndarray) -> tuple[float, np.ndarray]:
            totals = blocks.reduce(
                partial(_compute_loss_and_gradient, layers, trial_weights)
            )
            return totals[1] / totals[0], totals[2:] / totals[0]

        return minimise(objective, weights, max_iterations, tolerance)


def _stack_block(points: np.ndarray) -> np.ndarray:
    """Zero-pad a block and reshape it to (stacks, columns, rows).

    An extra last column is 1 for real rows and 0 for padding.
    """
    padded = np.zeros(
        (math.ceil(len(points) / STACK_ROWS) * STACK_ROWS, points.shape[1] + 1)
    )
    padded[: len(points), :-1], padded[: len(points), -1] = points, 1
    return padded.reshape(-1, STACK_ROWS, padded.shape[1]).mT.copy()


def _compute_loss_and_gradient(
    layers: list[int], weights: np.ndarray, _hashes: np.ndarray, stacks: np.ndarray
) -> np.ndarray:
    """Return a block's stack count, summed loss and summed gradient as one flat array.

    The sigmoid is (1 + tanh(x / 2)) / 2 and its derivative is (1 - tanh(x / 2)^2) / 4. With the
    constants folded into the weights, an activation costs a tanh and a square; the rest is matrix
    products. These run per stack, since BLAS multiplies such small matrices without copying them.
    """
    num_features, num_hidden, num_classes = layers
    hidden_weights = weights[: (num_features + 1) * num_hidden].reshape(-1, num_hidden)
    output_weights = (
        weights[hidden_weights.size : -num_classes]
        .reshape(num_hidden, num_classes)
        .T.copy()
        / 2
    )
    biases = weights[-num_classes:] + output_weights.sum(axis=1)
    one_hot_labels = stacks[:, :1] == np.arange(num_classes, dtype=float)[:, None]
    inputs, row_mask = stacks[:, 1:], stacks[:, -1:]
    row_weights = row_mask / row_mask.sum(axis=2, keepdims=True)

    hidden = inputs.mT @ (hidden_weights / 2)
    np.tanh(hidden, out=hidden)
    scores = output_weights @ hidden.mT + biases[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    count_and_loss = [len(stacks), -np.vdot(scores, one_hot_labels * row_weights)]

    errors = (np.exp(scores) - one_hot_labels) * row_weights
    bias_gradient = errors.sum(axis=(0, 2))
    output_gradient = ((errors @ hidden).sum(axis=0).T + bias_gradient) / 2
    # A row's errors sum to 0, so the last class can be derived from the others.
    error_input_products = (errors[:, :-1, None] * inputs[:, None]).reshape(
        len(stacks), -1, STACK_ROWS
    )
    tanh_squared_sums = (error_input_products @ np.square(hidden, out=hidden)).sum(
        axis=0
    )
    derivative_sums = (errors[:, :-1] @ inputs.mT).sum(axis=0).reshape(
        -1, 1
    ) - tanh_squared_sums
    hidden_gradients = (
        derivative_sums.reshape(num_classes - 1, -1, num_hidden)
        * (output_weights[:-1] - output_weights[-1])[:, None]
        / 2
    )
    return np.concatenate(
        [count_and_loss, hidden_gradients.sum(axis=0), output_gradient, bias_gradient],
        axis=None,
    )
