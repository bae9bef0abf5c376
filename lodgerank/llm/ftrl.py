"""Sparse multinomial logistic regression using FTRL-Proximal (McMahan et al., 2013), with temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rates and an elastic-net penalty."""

    rate: float = 2.0
    rate_damping: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        vectors: Sequence[SparseVector],
        labels: Sequence[int],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a features-by-classes weight matrix on the examples in input order. The L1 penalty keeps it sparse."""
        z, sqrt_n = np.zeros((2, *shape), np.float32)
        for _ in range(self.epochs):
            for (features, values), label in zip(vectors, labels):
                active_z = z.take(features, 0)
                active_sqrt_n = sqrt_n.take(features, 0)
                weights = self._leader(active_z, active_sqrt_n)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = values[:, None] * error
                new_sqrt_n = np.sqrt(
                    active_sqrt_n * active_sqrt_n + gradient * gradient
                )
                z[features] = (
                    active_z
                    + gradient
                    - (new_sqrt_n - active_sqrt_n) / self.rate * weights
                )
                sqrt_n[features] = new_sqrt_n
        return self._leader(z, sqrt_n)

    def _leader(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the linearised past losses plus the penalties.

        As in the paper, ``z`` accumulates the adjusted gradients and ``n`` the squared gradients.
        """
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.rate_damping + sqrt_n) / self.rate + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the softmax temperature that minimises log loss on held-out examples (Guo et al., 2017).

    Labels are smoothed with a pseudocount of one error; otherwise perfect accuracy would drive the temperature to zero.
    """
    if not len(labels) or logits.shape[1] < 2:
        return 1.0
    n_examples, n_classes = logits.shape
    targets = np.full(logits.shape, 1 / (n_examples + 2) / (n_classes - 1))
    targets[np.arange(n_examples), labels] = (n_examples + 1) / (n_examples + 2)
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])
