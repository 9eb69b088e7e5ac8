"""Grow a small node's subtree in a single task, using the same rules as the distributed fit."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Split scores are rounded to 12 decimal places before comparison.
SCORE_SCALE = 1e12

NODES_DDL = (
    "tree_no int, node_id string, position int, threshold double, n0 bigint, n1 bigint"
)
NODES_ARROW_SCHEMA = pa.schema(
    [
        ("tree_no", pa.int32()),
        ("node_id", pa.string()),
        ("position", pa.int32()),
        ("threshold", pa.float64()),
        ("n0", pa.int64()),
        ("n1", pa.int64()),
    ]
)


def grow_subtree(
    points: pa.Table, tree_params: Sequence[tuple[str, int, int]]
) -> pa.Table:
    """Build the subtree rooted at a node from its distinct feature vectors and their class counts.

    `tree_params` holds `(criterion, min_split, max_depth)` for each tree number.
    """
    tree_no = points["tree_no"][0].as_py()
    criterion, min_split, max_depth = tree_params[tree_no]
    vectors = points["x"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    counts = np.column_stack([points["n0"].to_numpy(), points["n1"].to_numpy()])

    nodes = []
    stack = [(points["node_id"][0].as_py(), vectors, counts)]
    while stack:
        node_id, vectors, counts = stack.pop()
        n0, n1 = counts.sum(axis=0).tolist()
        feature_index = threshold = None
        if (
            n0
            and n1
            and n0 + n1 >= min_split
            and len(node_id) <= max_depth
            and len(counts) > 1
        ):
            feature_index, threshold = _find_best_split(vectors, counts, criterion)
            left_mask = vectors[:, feature_index] <= threshold
            stack.append((node_id + "L", vectors[left_mask], counts[left_mask]))
            stack.append((node_id + "R", vectors[~left_mask], counts[~left_mask]))
        nodes.append((tree_no, node_id, feature_index, threshold, n0, n1))
    return pa.table(list(zip(*nodes)), schema=NODES_ARROW_SCHEMA)


def _find_best_split(
    vectors: np.ndarray, counts: np.ndarray, criterion: str
) -> tuple[int, float]:
    order = np.argsort(vectors.T, axis=1)
    values = np.take_along_axis(vectors.T, order, axis=1)
    # Candidates are ordered by feature, then threshold, so the first minimum breaks ties correctly.
    feature_indices, split_indices = np.nonzero(values[:, :-1] != values[:, 1:])
    left = np.cumsum(counts[order], axis=1)[feature_indices, split_indices]
    total = counts.sum(axis=0)
    scores = (
        _weighted_impurity(left, criterion)
        + _weighted_impurity(total - left, criterion)
    ) / total.sum()
    best = np.argmin(np.rint(scores * SCORE_SCALE))
    feature_index = int(feature_indices[best])
    split_index = split_indices[best]
    return (
        feature_index,
        float(
            values[feature_index, split_index] + values[feature_index, split_index + 1]
        )
        / 2,
    )


def _weighted_impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    n_rows = counts.sum(axis=1)
    if criterion == "gini":
        return 2.0 * counts[:, 0] * counts[:, 1] / n_rows
    return (counts * np.log2(n_rows[:, None] / np.maximum(counts, 1))).sum(axis=1)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
