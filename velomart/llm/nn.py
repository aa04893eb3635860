"""Small pieces that the models trained here share."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Adam:
    """Updates a dictionary of arrays in place from gradients under the same names."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, decay: float = 0.0) -> None:
        self.weights, self.rate, self.decay, self.step = weights, rate, decay, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            g = g + self.decay * self.weights[k]
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.step), self.square[k] / (1 - 0.999**self.step)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def started(rng: np.random.Generator, **shapes: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Random weights of the given shapes, scaled by how many inputs each output has."""
    return {k: (rng.standard_normal(s) / np.sqrt(max(1, int(np.prod(s[:-1]))))).astype(np.float32) for k, s in shapes.items()}
