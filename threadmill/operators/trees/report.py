"""Reports on fitted trees: size and accuracy, leaf decision rules, and feature importance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadmill.functions.literals import string, string_array
from threadmill.operators.joins import lookup_join
from threadmill.operators.trees.predict import NODE_KEY

_PARENT_ID = "left(node_id, depth)"
# Per-row gains up to this tolerance are floating-point error and are treated as zero.
_MIN_GAIN = 1e-14


def summarize_trees(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each tree's size, training confusion matrix and training accuracy."""
    confusion_cells = {
        "true_pos": (1, "n_class1"),
        "false_neg": (0, "n_class1"),
        "true_neg": (0, "n_class0"),
        "false_pos": (1, "n_class0"),
    }
    totals = nodes.groupBy(*by).agg(
        expr("count(*) AS n_nodes"),
        expr("count_if(feature IS NULL) AS n_leaves"),
        expr("max(depth) AS max_depth"),
        *(
            expr(
                f"sum(if(feature IS NULL AND prediction = {predicted}, {count_col}, 0)) AS {cell}"
            )
            for cell, (predicted, count_col) in confusion_cells.items()
        ),
    )
    return totals.selectExpr(
        "*", f"(true_pos + true_neg) / ({' + '.join(confusion_cells)}) AS accuracy"
    )


def prune_trees(
    nodes: DataFrame, limits: Sequence[tuple[int, int | None]]
) -> DataFrame:
    """Prune the trees to each stricter `(min_split, depth_limit)` pair, adding both as columns.

    Early stopping does not affect the remaining splits, so pruning a single fit is equivalent to
    refitting with each pair.
    """
    parents = nodes.selectExpr("tree", "node_id AS parent_id", "n_rows AS parent_rows")
    grid = ", ".join(
        f"({min_split}, int({'NULL' if depth is None else depth}))"
        for min_split, depth in limits
    )
    stop_condition = "n_rows < min_split OR depth = depth_limit"
    return (
        nodes.selectExpr("*", f"{_PARENT_ID} AS parent_id")
        .join(parents, ["tree", "parent_id"], "left")
        .selectExpr("*", f"inline(array({grid})) AS (min_split, depth_limit)")
        .filter(
            "depth = 0 OR (parent_rows >= min_split AND depth <= coalesce(depth_limit, depth))"
        )
        .withColumns(
            {
                c: expr(f"if({stop_condition}, NULL, {c})")
                for c in ("feature", "threshold")
            }
        )
        .select(*nodes.columns, "min_split", "depth_limit")
    )


def count_node_visits(nodes: DataFrame, leaf_counts: DataFrame) -> DataFrame:
    """Add each node's visit counts by class, `passed0` and `passed1`, from `Predictor.tally`."""
    visit_counts = (
        leaf_counts.selectExpr("*", "explode(sequence(1, length(leaf_id))) AS steps")
        .groupBy("tree", expr("left(leaf_id, steps) AS node_id"))
        .agg(expr("sum(passed0) AS passed0"), expr("sum(passed1) AS passed1"))
    )
    return nodes.join(visit_counts, NODE_KEY, "left").fillna(0, ["passed0", "passed1"])


def compute_leaf_ranges(
    nodes: DataFrame, feature_aliases: Mapping[str, str]
) -> DataFrame:
    """Return the feature ranges that define each leaf, with `n_rows`, `p1` and `prediction`.

    Each feature in `feature_aliases` gets an exclusive lower bound `<alias>_above` and an
    inclusive upper bound `<alias>_at_most`. Null means unbounded.
    """
    leaf_cols = ["tree", "leaf_id", "n_rows", "p1", "prediction"]
    # Start the path one step above the root so that a single-node tree still produces a row.
    steps = nodes.filter("feature IS NULL").selectExpr(
        "*", "explode(sequence(0, depth)) AS step_no"
    )
    paths = steps.selectExpr(
        "tree",
        "node_id AS leaf_id",
        "n_rows",
        "n_class1 / n_rows AS p1",
        "prediction",
        "left(node_id, step_no) AS node_id",
        "substring(node_id, step_no + 1, 1) AS turn",
    )
    bounds = {}
    for feature, alias in feature_aliases.items():
        feature_filter = f"feature = {string(feature)}"
        bounds[f"{alias}_above"] = (
            f"max(threshold) FILTER (WHERE {feature_filter} AND turn = 'R')"
        )
        bounds[f"{alias}_at_most"] = (
            f"min(threshold) FILTER (WHERE {feature_filter} AND turn = 'L')"
        )
    return (
        lookup_join(
            paths,
            nodes.select(*NODE_KEY, "feature", "threshold"),
            NODE_KEY,
            "left",
            ["leaf_id"],
        )
        .groupBy(leaf_cols)
        .agg(*(expr(bound).alias(name) for name, bound in bounds.items()))
        .select("tree", "leaf_id", *bounds, "n_rows", "p1", "prediction")
    )


def compute_feature_importance(
    nodes: DataFrame, tree_names: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the split count, normalized gain and minimum split depth per tree and feature."""
    child_impurity = (
        nodes.filter("depth > 0")
        .groupBy("tree", expr(f"{_PARENT_ID} AS node_id"))
        .agg(expr("sum(n_rows * impurity) AS remaining"))
    )
    gain = "n_rows * impurity - remaining"
    split_stats = (
        nodes.join(child_impurity, NODE_KEY)
        .groupBy("tree", "feature")
        .agg(
            expr("count(*) AS n_splits"),
            expr(f"sum(if({gain} > n_rows * {_MIN_GAIN}, {gain}, 0)) AS gain"),
            expr("min(depth) AS first_depth"),
        )
    )
    tree_features = nodes.sparkSession.sql(
        f"SELECT explode({string_array(tree_names)}) AS tree"
    ).selectExpr("tree", f"explode({string_array(features)}) AS feature")
    return tree_features.join(split_stats, ["tree", "feature"], "left").selectExpr(
        "tree",
        "feature",
        "coalesce(n_splits, 0) AS n_splits",
        "coalesce(try_divide(gain, sum(gain) OVER (PARTITION BY tree)), 0) AS importance",
        "first_depth",
    )
