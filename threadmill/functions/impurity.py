"""Impurity measures for binary classification, computed from per-class row counts."""

from __future__ import annotations

CRITERIA = ("gini", "entropy")


def impurity(criterion: str, n0: str, n1: str) -> str:
    """Compute Gini impurity or entropy in bits, depending on `criterion`; null for zero rows."""
    return f"try_divide({_weighted_impurity(criterion, n0, n1)}, {n0} + {n1})"


def split_impurity(
    criterion: str, left: tuple[str, str], right: tuple[str, str]
) -> str:
    """Compute the average impurity of a split's two child nodes, weighted by row count."""
    weighted_sum = f"{_weighted_impurity(criterion, *left)} + {_weighted_impurity(criterion, *right)}"
    return f"({weighted_sum}) / ({' + '.join(left + right)})"


def _weighted_impurity(criterion: str, n0: str, n1: str) -> str:
    """Compute impurity times row count. Symmetry ensures that mirrored splits tie exactly."""
    row_count = f"({n0} + {n1})"
    return (
        f"CASE WHEN {n0} = 0 OR {n1} = 0 THEN 0D "
        f"WHEN {criterion} = 'gini' THEN 2D * {n0} * {n1} / {row_count} "
        f"ELSE {n0} * log2({row_count} / {n0}) + {n1} * log2({row_count} / {n1}) END"
    )
