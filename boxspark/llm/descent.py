"""Gradient descent for training the small models in this package."""

from collections.abc import Callable, Sequence

import numpy as np


def adam(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    max_norm: float = 1.0,
) -> None:
    """Update ``params`` in place using Adam, with gradient clipping and learning rate decay to 0."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        grads = grad_fn()
        grad_norm = sum(float(np.vdot(grad, grad)) for grad in grads) ** 0.5
        clip_factor = max_norm / max(grad_norm, max_norm)
        step_size = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, m, v in zip(params, grads, first_moments, second_moments):
            m += 0.1 * (clip_factor * grad - m)
            v += 0.01 * ((clip_factor * grad) ** 2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
