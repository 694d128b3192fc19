"""Numerical optimization for the small convex models in this package."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps a parameter vector to its loss and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS until the relative loss improvement is at most ``tolerance`` or ``max_steps`` is reached."""
    params, history = initial_params, deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12:
            step = step / 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        converged = loss - new_loss <= tolerance * abs(loss)
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - (gradient_delta @ direction) / (step @ gradient_delta)
        ) * step
    return direction
