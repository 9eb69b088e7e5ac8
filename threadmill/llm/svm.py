"""Linear support vector machines on sparse features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_FULL_PASS_INTERVAL = 5

SparseVector = tuple[np.ndarray, np.ndarray]


def fit_linear_svm(
    examples: Sequence[SparseVector],
    labels: Sequence[bool],
    n_features: int,
    cost: float,
    tolerance: float = 0.02,
    max_passes: int = 40,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize `(|w|^2 + b^2) / 2 + cost * hinge loss`.

    Uses dual coordinate descent (Hsieh et al., 2008): each step solves exactly for one example's
    dual variable. Most passes visit only the active set of examples updated in the previous pass.
    Examples are shuffled with a fixed seed, so results are reproducible.

    Args:
        examples: `(indices, values)` pairs, with unique feature indices in each example.
        tolerance: stop once no example violates its optimality condition by more than this.
    """
    weights, bias = np.zeros(n_features), 0.0
    signs = [1.0 if is_positive else -1.0 for is_positive in labels]
    hessian_diag = [float(values @ values) + 1.0 for _, values in examples]
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    active = range(len(examples))
    for n_passes in range(1, max_passes + 1):
        max_violation, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            indices, values = examples[i]
            gradient = signs[i] * (float(weights.take(indices) @ values) + bias) - 1.0
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (new_alpha - alphas[i]) * signs[i]:
                weights[indices] += step * values
                bias += step
                alphas[i] = new_alpha
                max_violation = max(max_violation, abs(gradient))
                updated.append(i)
        if max_violation <= tolerance and len(active) == len(examples):
            break
        needs_full_pass = (
            max_violation <= tolerance or n_passes % _FULL_PASS_INTERVAL == 0
        )
        active = range(len(examples)) if needs_full_pass else updated
    return weights, bias


def confidence(margin: float) -> float:
    """Map a margin to a score in [0, 1]: 0.5 at the decision boundary, 0.88 at a margin of 1."""
    return float(1.0 + np.tanh(margin)) / 2.0
