"""Penalised logistic regression over categorical terms.

Rows with equal terms are one pattern, so Spark reduces any number of rows to one count per
pattern, and only those counts reach the fit. They are whole numbers, so the result does not
depend on how the rows were partitioned.
"""

from __future__ import annotations

import numpy as np

MAX_ROUNDS = 100


def fit_logistic(terms: np.ndarray, rows: np.ndarray, positive: np.ndarray, penalty: float) -> np.ndarray | None:
    """Intercept and one coefficient per column of `terms` (patterns x terms, each 0 or 1).

    `rows` and `positive` count the rows of each pattern and those with a true answer. The result
    minimises mean log loss + penalty * sum of squared coefficients, without the intercept; with a
    penalty above 0 there is exactly one such solution, also for terms that no row has. None when
    all answers are equal or there are none.
    """
    total, yes = rows.sum(), positive.sum()
    if yes == 0 or yes == total:
        return None
    design = np.column_stack([np.ones(len(terms)), terms]).astype(float)
    ridge = np.full(design.shape[1], 2 * penalty)
    ridge[0] = 0
    weights = np.zeros(design.shape[1])
    weights[0] = np.log(yes / (total - yes))

    def loss(w: np.ndarray) -> float:
        score = design @ w
        return (rows * np.logaddexp(0, score) - positive * score).sum() / total + (ridge * w * w).sum() / 2

    now = loss(weights)
    for _ in range(MAX_ROUNDS):
        chance = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (rows * chance - positive) / total + ridge * weights
        bend = (design * (rows * chance * (1 - chance) / total)[:, None]).T @ design + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        size = 1.0
        while loss(weights - size * step) > now and size > 1e-9:  # a full step can overshoot far from the solution
            size /= 2
        weights = weights - size * step
        now = loss(weights)
        if np.abs(step).max() < 1e-12:
            break
    return weights
