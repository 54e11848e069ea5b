"""L-BFGS minimisation of a smooth convex objective whose value and gradient require a pass over the data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 20


def iterate_lbfgs(
    objective: Objective, point: np.ndarray
) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
    """Yield the point, loss and gradient initially and after each L-BFGS step, until the loss stops decreasing."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / (1 + np.linalg.norm(gradient))
    while True:
        yield point, loss, gradient
        step, alphas = -gradient, []
        for point_delta, grad_delta in reversed(history):
            alphas.append(point_delta @ step / (point_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        for point_delta, grad_delta in history:
            step = step + point_delta * (
                alphas.pop() - grad_delta @ step / (point_delta @ grad_delta)
            )
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 3
        if trial[0] >= loss:
            return
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
            scale = step @ grad_delta / (grad_delta @ grad_delta)
        point, (loss, gradient) = point + step, trial


def minimise(
    objective: Objective, initial_point: np.ndarray, tolerance: float = 1e-3
) -> np.ndarray:
    """Run L-BFGS until the relative loss decrease over five steps is within ``tolerance``; return the final point."""
    recent_losses: deque[float] = deque([np.inf], maxlen=5)
    for point, loss, _ in iterate_lbfgs(objective, initial_point):
        if recent_losses[0] - loss <= tolerance * abs(loss):
            break
        recent_losses.append(loss)
    return point
