"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, 2006, algorithms 7.5, 3.5 and 3.6).

The constants and stopping criteria match Spark ML's, so both optimisers take the same steps.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Number of past steps used for the search direction and for the convergence check, respectively.
_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20

_MAX_LINE_SEARCH_STEPS = 10
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9

# Maps weights to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _LineSearchPoint(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(
    objective: Objective, weights: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Minimise ``objective`` from the initial ``weights``, for at most ``max_iterations``.

    Stops early once the relative loss improvement or gradient norm falls to ``tolerance``.
    """
    loss, gradient = objective(weights)
    history = deque(maxlen=_HISTORY_SIZE)
    recent_losses = deque([np.inf], _CONVERGENCE_WINDOW)
    min_improvement = tolerance * loss
    for _ in range(max_iterations):
        if max(recent_losses) - loss <= min_improvement:
            break
        if np.linalg.norm(gradient) <= max(tolerance * loss, 1e-8):
            break
        while True:
            direction = _compute_search_direction(gradient, history)
            step_length = (
                1.0 if len(recent_losses) > 1 else 1 / np.linalg.norm(direction)
            )
            start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
            if accepted := _line_search(
                objective, weights, direction, start, step_length
            ):
                break
            if not history:
                return weights
            history.clear()
        step = accepted.length * direction
        history.append((step, accepted.gradient - gradient))
        weights = weights + step
        loss = accepted.loss
        gradient = accepted.gradient
        recent_losses.append(loss)
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent steps and gradient deltas."""
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_length: float,
) -> _LineSearchPoint | None:
    """Find a step along ``direction`` that meets the strong Wolfe conditions, or return None."""
    best = start
    bracket_end = None
    attempts_left = _MAX_LINE_SEARCH_STEPS
    while attempts_left and start.slope < 0 and np.isfinite(step_length):
        loss, gradient = objective(weights + step_length * direction)
        trial = _LineSearchPoint(step_length, loss, gradient @ direction, gradient)
        bracketed = bracket_end is not None
        if (
            loss > start.loss + _WOLFE_C1 * step_length * start.slope
            or loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _WOLFE_C2 * abs(start.slope):
            return trial
        else:
            if (
                trial.slope * (bracket_end.length - best.length if bracketed else 1)
                >= 0
            ):
                bracket_end = best
            best = trial
        attempts_left = (
            _MAX_LINE_SEARCH_STEPS
            if bracket_end and not bracketed
            else attempts_left - 1
        )
        step_length = (
            _interpolate_cubic(best, bracket_end) if bracket_end else 1.5 * step_length
        )
    return None


def _interpolate_cubic(*endpoints: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic through two points, clipped to the interval's middle 80%."""
    lower, upper = sorted(endpoints, key=lambda point: point.length)
    width = upper.length - lower.length
    d1 = lower.slope + upper.slope - 3 * (upper.loss - lower.loss) / width
    d2 = np.sqrt(d1 * d1 - lower.slope * upper.slope)
    fraction = (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2)
    return upper.length - width * np.clip(fraction, 0.1, 0.9)
