"""Adam and L-BFGS optimisers for training the small models in this package."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping

import numpy as np


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) with per-array learning rates that decay over ``steps``."""

    def __init__(
        self,
        weights: Mapping[str, np.ndarray],
        learning_rates: Mapping[str, float],
        steps: int,
    ):
        self._weights = weights
        self._rates = learning_rates
        self._planned = steps
        self._steps = 0
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        lr_decay = min(1.0, 2 * (1 - self._steps / self._planned))
        self._steps += 1
        correction = lr_decay * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            param = self._weights[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                self._rates[name]
                * correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-7)
            )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Return the minimiser of a smooth convex function using L-BFGS. ``objective`` returns (value, gradient)."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=10)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        else:
            direction = direction / max(1.0, np.linalg.norm(direction))
        for delta_x, delta_grad in history:
            direction = (
                direction
                + (alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad))
                * delta_x
            )

        while (expected_decrease := -gradient @ direction) > 1e-5 * max(
            1.0, abs(value)
        ):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction = direction / 2
        else:
            return x
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x
