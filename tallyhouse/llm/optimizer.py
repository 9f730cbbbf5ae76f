"""The optimizer shared by the small learned models."""

import numpy as np


class Adam:
    """Gradient descent with per-parameter adaptive learning rates (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray, beta1: float = 0.9, beta2: float = 0.99):
        self._parameters = parameters
        self._momentum = beta1
        self._memory = beta2
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one descent step to the parameters in place."""
        self._steps += 1
        self._mean += (1 - self._momentum) * (gradient - self._mean)
        self._square += (1 - self._memory) * (gradient * gradient - self._square)
        bias_correction = (1 - self._memory**self._steps) ** 0.5 / (
            1 - self._momentum**self._steps
        )
        self._parameters -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-4)
        )
