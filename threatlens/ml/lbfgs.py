"""Driver-side L-BFGS updates and convergence bounds for distributed training."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_BACKTRACK_FACTOR = 0.3


class LbfgsOptimizer:
    """L-BFGS for a non-negative convex loss plus an L2 penalty of strength ``l2``.

    The caller evaluates the objective at ``trial`` and passes the result to ``update``. Each
    evaluation also yields a quadratic lower bound on the objective. Optimal quadratic averaging
    (Drusvyatskiy, Fazel and Roy, 2018) combines these into a lower bound on the minimum, so
    ``gap`` bounds the remaining improvement.
    """

    def __init__(
        self, size: int, l2: float, precondition: Callable[[np.ndarray], np.ndarray]
    ):
        self.trial = self.best = np.zeros(size)
        self.value = np.inf
        self._l2 = l2
        self._precondition = precondition
        self._gradient = np.zeros(size)
        self._history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=_HISTORY_SIZE
        )
        self._floor, self._floor_at = 0.0, np.zeros(size)

    @property
    def gap(self) -> float:
        """Upper bound on the optimality gap at ``best``."""
        return self.value - self._floor

    def update(self, value: float, gradient: np.ndarray) -> None:
        """Choose the next trial point, given the objective value and gradient at ``trial``."""
        self._raise_floor(value, gradient)
        step = self.trial - self.best
        if value > self.value + _SUFFICIENT_DECREASE * _dot(self._gradient, step):
            self.trial = self.best + _BACKTRACK_FACTOR * step
            return
        grad_diff = gradient - self._gradient
        if (curvature := _dot(step, grad_diff)) > 0:
            self._history.append((step, grad_diff, curvature))
        self.best, self.value, self._gradient = self.trial, value, gradient
        self.trial = self.best - self._newton_step()

    def _newton_step(self) -> np.ndarray:
        if not self._history:
            direction = self._precondition(self._gradient)
            slope = _dot(self._gradient, direction)
            return direction * (self.value / slope if slope else 0)
        residual, alphas = self._gradient.copy(), []
        for step, grad_diff, curvature in reversed(self._history):
            alphas.append(_dot(step, residual) / curvature)
            residual -= alphas[-1] * grad_diff
        _, grad_diff, curvature = self._history[-1]
        scale = curvature / _dot(grad_diff, self._precondition(grad_diff))
        direction = scale * self._precondition(residual)
        for (step, grad_diff, curvature), alpha in zip(self._history, reversed(alphas)):
            direction += step * (alpha - _dot(grad_diff, direction) / curvature)
        return direction

    def _raise_floor(self, value: float, gradient: np.ndarray) -> None:
        lower_bound = value - _dot(gradient, gradient) / (2 * self._l2)
        center_shift = self.trial - gradient / self._l2 - self._floor_at
        quad_coef = self._l2 / 2 * _dot(center_shift, center_shift)
        linear_coef = lower_bound - self._floor + quad_coef
        weight = (
            np.clip(linear_coef / (2 * quad_coef), 0, 1)
            if quad_coef
            else float(linear_coef > 0)
        )
        self._floor += weight * linear_coef - weight**2 * quad_coef
        self._floor_at = self._floor_at + weight * center_shift


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS threads, whose overhead dominates at this size."""
    return float(np.einsum("i,i", left, right))
