"""Gradient descent for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    rate: float,
    lasso: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero.

    ``lasso`` is the L1 penalty on each parameter, which shrinks uninformative ones to zero.
    """
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, num_steps + 1):
        grad = grad_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= step_size * first_moment / (1 - 0.9**step)
        params -= np.clip(params, -step_size * lasso, step_size * lasso)
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
