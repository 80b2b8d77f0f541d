"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, 2006), for losses that need a table scan to evaluate.

The constants match MLlib's, so that both optimisers take the same steps.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

HISTORY_SIZE = 10
TOLERANCE = 1e-6
CONVERGENCE_WINDOW = 20
MAX_LINE_SEARCH_EVALS = 10
DECREASE, CURVATURE = 1e-4, 0.9

# Maps weights to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _LineSearchPoint(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton direction from ``(step, gradient difference)`` pairs, ordered newest first."""
    direction, alphas = -gradient, []
    for step, grad_diff in history:
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[0]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _interpolate_cubic(*endpoints: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic through two points, clipped to the middle 80% of their interval."""
    left, right = sorted(endpoints, key=lambda point: point.length)
    span = right.length - left.length
    d1 = left.slope + right.slope + 3 * (left.loss - right.loss) / span
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    minimiser = right.length - span * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(minimiser, left.length + 0.1 * span, left.length + 0.9 * span)


def _line_search(
    evaluate_step: Callable[[float], _LineSearchPoint],
    start: _LineSearchPoint,
    step_size: float,
) -> _LineSearchPoint | None:
    """Return a point that satisfies the strong Wolfe conditions relative to ``start``, or None if the search fails."""

    def violates_armijo(point):
        return point.loss > start.loss + DECREASE * point.length * start.slope

    def satisfies_curvature(point):
        return abs(point.slope) <= CURVATURE * abs(start.slope)

    def zoom(low, high):
        for _ in range(MAX_LINE_SEARCH_EVALS):
            point = evaluate_step(_interpolate_cubic(low, high))
            if violates_armijo(point) or point.loss >= low.loss:
                high = point
            elif satisfies_curvature(point):
                return point
            else:
                low, high = point, (
                    low if point.slope * (high.length - low.length) >= 0 else high
                )
        return None

    previous = start
    for attempt in range(MAX_LINE_SEARCH_EVALS):
        point = evaluate_step(step_size)
        if not np.isfinite(point.loss):
            step_size /= 2
        elif violates_armijo(point) or (attempt and point.loss >= previous.loss):
            return zoom(previous, point)
        elif satisfies_curvature(point):
            return point
        elif point.slope >= 0:
            return zoom(point, previous)
        else:
            previous, step_size = point, 1.5 * step_size
    return None


def minimise(objective: Objective, weights: np.ndarray, steps: int) -> np.ndarray:
    """Return the weights after up to ``steps`` iterations, stopping early on convergence or line search failure."""
    loss, gradient = objective(weights)
    history = deque(maxlen=HISTORY_SIZE)
    losses = deque([np.inf], CONVERGENCE_WINDOW)

    def evaluate_step(step_size):
        trial_loss, trial_gradient = objective(weights + step_size * direction)
        return _LineSearchPoint(
            step_size, trial_loss, trial_gradient @ direction, trial_gradient
        )

    for iteration in range(steps):
        if (
            np.linalg.norm(gradient) <= max(TOLERANCE * abs(loss), 1e-8)
            or abs(loss - max(losses)) <= TOLERANCE
        ):
            break
        while True:
            direction = _compute_search_direction(gradient, history)
            start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
            if point := _line_search(
                evaluate_step,
                start,
                1.0 if iteration else 1 / np.linalg.norm(direction),
            ):
                break
            if not history:
                return weights
            history.clear()
        new_weights = weights + point.length * direction
        history.appendleft((new_weights - weights, point.gradient - gradient))
        weights, loss, gradient = new_weights, point.loss, point.gradient
        losses.append(loss)
    return weights
