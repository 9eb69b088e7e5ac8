"""Fit exact, unpruned CART trees (Breiman et al., 1984) on integer features.

Rows are first aggregated into points: distinct feature vectors with class counts. All trees are
then grown together, level by level. Each level builds a histogram per node and feature, takes its
cumulative sum and selects the lowest-impurity split per node. As in PLANET (Panda et al., 2009),
once a node is small enough, a single task builds its whole subtree, so the deep levels of a tree
cost one stage instead of one job per level.

MLlib's trees give different results: they use global thresholds, apply the minimum size to child
nodes, merge leaves of the same class and stop at depth 30.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType

from threadmill.functions.impurity import CRITERIA, impurity, split_impurity
from threadmill.functions.literals import string, string_array
from threadmill.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    union_by_name,
)
from threadmill.operators.trees.subtree import (
    NODES_ARROW_SCHEMA,
    NODES_DDL,
    SCORE_SCALE,
    grow_subtree,
)
from threadmill.runtime import LoopState, materialize

# Maximum node size (distinct vectors times features) for building a subtree in a single task.
MAX_VALUES_PER_TASK = 500_000

NODE_COLUMNS = (
    "node_id",
    "depth",
    "feature",
    "threshold",
    "impurity",
    "n_rows",
    "n_class0",
    "n_class1",
    "prediction",
)

_NODE_KEY = ["tree_no", "node_id"]
_NO_DEPTH_LIMIT = 2**31 - 1
# Up to this bound, the midpoint of two integers is exactly representable as a double.
_MAX_FEATURE_VALUE = 2**51


@dataclass(frozen=True)
class TreeSpec:
    """Training configuration for one tree.

    A node is a leaf if it is pure, has fewer than `min_split` rows, is at `max_depth` or has only
    constant features. Any other node is split, even with zero gain, at the midpoint with the
    lowest weighted impurity. Ties are broken by feature order, then by the lower threshold.
    `trains_on` is a SQL predicate that selects the tree's training rows.
    """

    name: str
    features: Sequence[str]
    criterion: str = "gini"
    min_split: int = 10
    max_depth: int = _NO_DEPTH_LIMIT
    trains_on: str = "true"

    def __post_init__(self):
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"The criterion must be one of {CRITERIA}, not {self.criterion!r}"
            )


def fit_trees(
    training_df: DataFrame,
    specs: Sequence[TreeSpec],
    weight: str = "1",
    task_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Fit trees on rows with a 0/1 `label`. Returns `tree, criterion` and the `NODE_COLUMNS`.

    `weight` is a SQL expression for each row's frequency weight. A tree without training rows has
    no nodes. The result does not depend on `task_values`.
    """
    max_task_vectors = task_values // max(1, *(len(spec.features) for spec in specs))
    points_state = LoopState()
    points = points_state.replace(
        _aggregate_distinct_points(training_df, specs, weight)
    )
    level_dfs, subtree_inputs = [], []
    while True:
        level_df = materialize(_select_best_splits(points, specs))
        level_dfs.append(level_df.select(NODES_ARROW_SCHEMA.names))
        child_points = _route_to_children(points, level_df)
        if level_df.filter(
            f"greatest(left_vectors, right_vectors) > {max_task_vectors}"
        ).isEmpty():
            subtree_inputs.append(child_points)
            break
        fits_in_task = col("node_vectors") <= max_task_vectors
        subtree_inputs.append(materialize(child_points.filter(fits_in_task)))
        points = points_state.replace(
            child_points.filter(~fits_in_task).drop("node_vectors")
        )

    hyperparams = [(spec.criterion, spec.min_split, spec.max_depth) for spec in specs]
    # An explicit partition count stops adaptive execution from coalescing these expensive groups.
    subtrees_df = (
        union_by_name(subtree_inputs)
        .repartition(get_shuffle_partitions(points), *_NODE_KEY)
        .groupBy(_NODE_KEY)
        .applyInArrow(
            lambda node_points: grow_subtree(node_points, hyperparams), NODES_DDL
        )
    )
    return materialize(_format_nodes(union_by_name([*level_dfs, subtrees_df]), specs))


def score_root_splits(training_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return every candidate root split with its class counts per side and impurity per criterion."""
    points = _aggregate_distinct_points(
        training_df, [TreeSpec("root", features)], weight="1"
    )
    return (
        _compute_candidate_splits(points)
        .filter("threshold IS NOT NULL")
        .selectExpr(
            f"{string_array(features)}[position] AS feature",
            "threshold",
            "left0 + left1 AS n_left",
            "right0 + right1 AS n_right",
            "left1 AS n_left_class1",
            "right1 AS n_right_class1",
            *(
                f"{_split_score_sql(string(criterion))} AS {criterion}"
                for criterion in CRITERIA
            ),
        )
    )


def _aggregate_distinct_points(
    training_df: DataFrame, specs: Sequence[TreeSpec], weight: str
) -> DataFrame:
    """Return the distinct feature vectors `x` at each root, with class counts `n0` and `n1`."""
    vectors_sql = ", ".join(
        f"if({s.trains_on}, {_feature_vector_sql(training_df, s.features)}, NULL)"
        for s in specs
    )
    validated_label = (
        "if(label IN (0, 1), label, raise_error('A label must be 0 or 1')) AS label"
    )
    in_range = f"forall(x, value -> value >= -{_MAX_FEATURE_VALUE} AND value <= {_MAX_FEATURE_VALUE})"
    validated_vector = (
        f"if({in_range}, x, raise_error('A feature is null or too large')) AS x"
    )
    return (
        training_df.selectExpr(
            f"posexplode(array({vectors_sql})) AS (tree_no, x)",
            validated_label,
            f"{weight} AS n",
        )
        .filter("x IS NOT NULL")
        .groupBy("tree_no", "x")
        .agg(expr("sum(n * (1 - label)) AS n0"), expr("sum(n * label) AS n1"))
        .selectExpr("tree_no", "'T' AS node_id", validated_vector, "n0", "n1")
    )


def _feature_vector_sql(training_df: DataFrame, features: Sequence[str]) -> str:
    for feature in features:
        if not isinstance(training_df.schema[feature].dataType, IntegralType):
            raise TypeError(f"The feature {feature} must hold whole numbers")
    # An empty feature list falls back to a constant, which produces a root-only tree.
    return f"array({', '.join(f'bigint({feature})' for feature in features) or '0L'})"


def _build_histogram(points: DataFrame) -> DataFrame:
    """Compute class and vector counts per node, feature and value.

    Features are sparse, especially tag flags, so zeros are only counted for the first feature,
    which gives the node totals. Other features derive their zero counts by subtracting their
    nonzero counts from those totals.
    """
    count_columns = ("n0", "n1", "n_vectors")
    counts_df = (
        points.selectExpr(
            "*", "size(x) AS width", "1 AS n_vectors", "posexplode(x) AS (at, found)"
        )
        .filter("at = 0 OR found <> 0")
        .groupBy(*_NODE_KEY, "width", "at", "found")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )
    target_positions = "if(at = 0, sequence(0, width - 1), array(at, at))"
    return (
        counts_df.selectExpr(
            "*", f"posexplode({target_positions}) AS (entry, position)"
        )
        .selectExpr(
            "*", "if(entry = 0, found, 0) AS value", "if(entry * at = 0, 1, -1) AS sign"
        )
        .repartition(*_NODE_KEY, "position")
        .groupBy(*_NODE_KEY, "position", "value")
        .agg(*(expr(f"sum(sign * {column}) AS {column}") for column in count_columns))
        .filter("n_vectors > 0")
    )


def _compute_candidate_splits(points: DataFrame) -> DataFrame:
    """Return the split above each value, per node and feature. The last has a null threshold.

    The window runs over the histogram instead of the raw rows. A feature that counts r events in
    total has at most sqrt(2r) + 1 bins, regardless of the number of users or their skew.
    """
    window_spec = "PARTITION BY tree_no, node_id, position ORDER BY value"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    suffixes = ("0", "1", "_vectors")
    return _build_histogram(points).selectExpr(
        *_NODE_KEY,
        "position",
        f"(value + lead(value) OVER ({window_spec})) / 2 AS threshold",
        *(f"sum(n{suffix}) {running_window} AS left{suffix}" for suffix in suffixes),
        *(
            f"sum(n{suffix}) {full_window} - sum(n{suffix}) {running_window} AS right{suffix}"
            for suffix in suffixes
        ),
    )


def _select_best_splits(points: DataFrame, specs: Sequence[TreeSpec]) -> DataFrame:
    """Return one row per node with its best split. The split columns are null for leaves."""
    score_sql = _split_score_sql(
        _per_tree_value_sql(string(spec.criterion) for spec in specs)
    )
    ranking_struct = (
        f"struct(rint({score_sql} * {SCORE_SCALE}D) AS score, "
        "position, threshold, left_vectors, right_vectors)"
    )
    can_split = (
        "threshold IS NOT NULL AND n0 > 0 AND n1 > 0 "
        f"AND n0 + n1 >= {_per_tree_value_sql(spec.min_split for spec in specs)} "
        f"AND length(node_id) <= {_per_tree_value_sql(spec.max_depth for spec in specs)}"
    )
    return (
        _compute_candidate_splits(points)
        .selectExpr("*", "left0 + right0 AS n0", "left1 + right1 AS n1")
        .groupBy(*_NODE_KEY, "n0", "n1")
        .agg(expr(f"min(if({can_split}, {ranking_struct}, NULL)) AS best"))
        .select(*_NODE_KEY, "n0", "n1", "best.*")
    )


def _route_to_children(points: DataFrame, level_df: DataFrame) -> DataFrame:
    """Assign each point to a child of its current node, dropping points that are in a leaf."""
    splits_df = level_df.filter("threshold IS NOT NULL").drop("n0", "n1", "score")
    return lookup_join(points, splits_df, _NODE_KEY, "inner", ["x"]).selectExpr(
        "tree_no",
        "concat(node_id, if(x[position] <= threshold, 'L', 'R')) AS node_id",
        "if(x[position] <= threshold, left_vectors, right_vectors) AS node_vectors",
        "x",
        "n0",
        "n1",
    )


def _format_nodes(nodes: DataFrame, specs: Sequence[TreeSpec]) -> DataFrame:
    criterion = _per_tree_value_sql(string(spec.criterion) for spec in specs)
    return nodes.selectExpr(
        f"{_per_tree_value_sql(string(spec.name) for spec in specs)} AS tree",
        f"{criterion} AS criterion",
        "node_id",
        "length(node_id) - 1 AS depth",
        f"get({_per_tree_value_sql(string_array(spec.features) for spec in specs)}, position) AS feature",
        "threshold",
        f"{impurity(criterion, 'n0', 'n1')} AS impurity",
        "n0 + n1 AS n_rows",
        "n0 AS n_class0",
        "n1 AS n_class1",
        "int(n1 > n0) AS prediction",
    )


def _split_score_sql(criterion: str) -> str:
    return split_impurity(criterion, ("left0", "left1"), ("right0", "right1"))


def _per_tree_value_sql(values: Iterable[object]) -> str:
    return f"array({', '.join(map(str, values))})[tree_no]"
