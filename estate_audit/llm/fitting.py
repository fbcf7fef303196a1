"""L-BFGS optimizer shared by the two trained models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(objective: Objective, num_params: int, iterations: int) -> np.ndarray:
    """Minimize a convex objective that returns (loss, gradient), using L-BFGS starting from zero."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -_newton_step(gradient, history)
        for _ in range(40):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian to the gradient with the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
