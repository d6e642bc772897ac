"""Logistic regression by damped Newton steps, for models with few weights."""

from __future__ import annotations

import numpy as np

STEPS, LEAST_STEP = 200, 1e-12


def fit(x: np.ndarray, hit: np.ndarray, ridge: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Weights of the least logistic loss of ``hit`` (0 or 1) given ``x``, drawn to ``prior`` by the diagonal ``ridge``.

    A step that doesn't lower the loss is halved until it does, so the weights
    never swing. Raises ArithmeticError if the loss still falls after ``STEPS`` steps.
    """

    def loss(weights: np.ndarray) -> float:
        sums = x @ weights
        return float((np.logaddexp(0, sums) - hit * sums).sum() + ridge @ (weights - prior) ** 2 / 2)

    weights, now = prior.astype(float), loss(prior)
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (hit - chance) - ridge * (weights - prior)
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.diag(ridge), slope)
        gain = slope @ step
        if gain <= 1e-9 * (1 + now):
            return weights
        size = 1.0
        while (then := loss(weights + size * step)) > now - 1e-4 * size * gain:
            size /= 2
            if size < LEAST_STEP:
                return weights
        weights, now = weights + size * step, then
    raise ArithmeticError(f"no least loss after {STEPS} steps")
