"""Cross-validate trees and reduce their size through binning or hyperparameter tuning."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from threadmill.functions.impurity import CRITERIA
from threadmill.functions.literals import string
from threadmill.operators.estimates import estimate_quantile_cuts
from threadmill.operators.trees.fit import TreeSpec, fit_trees
from threadmill.operators.trees.predict import Predictor, replicate_per_tree
from threadmill.operators.trees.report import count_node_visits, prune_trees
from threadmill.runtime import materialize

_MAX_QUANTILE_BINS = 256


@dataclass(frozen=True)
class TuningGrid:
    """The hyperparameter values to search and the number of cross-validation folds."""

    criteria: Sequence[str] = CRITERIA
    depths: Sequence[int] = (2, 3, 4, 5, 6, 8)
    min_splits: Sequence[int] = (10, 50, 200, 1000)
    folds: int = 3


def fit_binned_tree(
    examples: DataFrame, spec: TreeSpec, max_thresholds: int = 32
) -> DataFrame:
    """Fit a tree that uses at most `max_thresholds` thresholds per feature.

    Values are first mapped to quantile bins. This bounds the number of distinct feature vectors,
    so the work after the first pass does not grow with the input size.
    """
    bin_edges = _compute_bin_edges(examples, spec.features, max_thresholds)
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *edges, math.inf] for edges in bin_edges.values()],
        inputCols=list(bin_edges),
        outputCols=[f"{feature}_bin" for feature in bin_edges],
    )
    binned = bucketizer.transform(examples).withColumns(
        {f: expr(f"int({f}_bin)") for f in bin_edges}
    )
    # Map thresholds back to feature values. Edge b separates bins b and b + 1.
    cases = " ".join(
        f"WHEN {string(feature)} THEN array({', '.join(f'{e}D' for e in edges)})[int(threshold)]"
        for feature, edges in bin_edges.items()
    )
    return fit_trees(binned, [spec]).withColumn(
        "threshold", expr(f"CASE feature {cases} END")
    )


def cross_validate(
    examples: DataFrame, specs: Sequence[TreeSpec], folds: int
) -> DataFrame:
    """Run k-fold cross-validation for each tree spec, training all folds in a single fit.

    `examples` needs a zero-based `fold` column. Folds with no training or test rows are omitted.
    """
    return (
        _evaluate_leaves(examples, specs, folds)
        .groupBy("name", "fold")
        .agg(
            expr("sum(n_rows) AS n_train"),
            expr("sum(n_test) AS n_test"),
            expr("sum(n_correct) AS n_correct"),
        )
        .filter("n_test > 0")
        .selectExpr("*", "n_correct / n_test AS accuracy")
    )


def compute_calibration(
    examples: DataFrame, specs: Sequence[TreeSpec], folds: int, n_bins: int = 10
) -> DataFrame:
    """Return the observed class 1 rate of held-out rows for each predicted probability bin.

    An unpruned tree is overconfident: `observed_p1` is less extreme than `mean_p1`.
    """
    return (
        _evaluate_leaves(examples, specs, folds)
        .filter("n_test > 0")
        .groupBy(
            "name",
            expr(f"int(least({n_bins} * n_class1 DIV n_rows, {n_bins - 1})) AS band"),
        )
        .agg(
            expr("sum(n_test) AS n_test"),
            expr("sum(n_test * (n_class1 / n_rows)) / sum(n_test) AS mean_p1"),
            expr("sum(passed1) / sum(n_test) AS observed_p1"),
        )
    )


def tune_tree(
    examples: DataFrame,
    name: str,
    features: Sequence[str],
    key: str,
    grid: TuningGrid = TuningGrid(),
) -> tuple[DataFrame, DataFrame]:
    """Select hyperparameters by cross-validated grid search and fit the best tree on all rows.

    Folds are assigned by hashing `key`. Returns the tree's nodes and the trials, with the best
    flagged as `chosen`. Only the least constrained tree per criterion and fold is fitted; the
    other candidates are derived by pruning it. Ties are broken in favor of the simpler tree.
    """
    examples = examples.selectExpr(
        "*", f"int(pmod(xxhash64({key}), {grid.folds})) AS fold"
    )
    base_specs = [
        TreeSpec(criterion, features, criterion, min(grid.min_splits), max(grid.depths))
        for criterion in grid.criteria
    ]
    nodes = fit_trees(examples, base_specs + _build_fold_specs(base_specs, grid.folds))

    param_cols = ["criterion", "depth_limit", "min_split"]
    trials = materialize(
        prune_trees(
            _evaluate_nodes(nodes, examples, base_specs),
            list(product(grid.min_splits, grid.depths)),
        )
        .filter("feature IS NULL")
        .groupBy(param_cols)
        .agg(expr("try_divide(sum(n_correct), sum(n_test)) AS accuracy"))
    )
    sort_order = [desc("accuracy"), "depth_limit", desc("min_split"), desc("criterion")]
    fallback_params = (grid.criteria[0], min(grid.depths), max(grid.min_splits))
    criterion, depth, min_split = (
        trials.sort(sort_order).select(param_cols).first() or fallback_params
    )

    is_chosen = f"criterion = '{criterion}' AND depth_limit = {depth} AND min_split = {min_split}"
    tree = prune_trees(nodes.filter(f"tree = '{criterion}'"), [(min_split, depth)])
    return tree.withColumn("tree", lit(name)), trials.selectExpr(
        "*", f"{is_chosen} AS chosen"
    )


def _build_fold_specs(specs: Sequence[TreeSpec], folds: int) -> list[TreeSpec]:
    return [
        replace(
            s, name=f"{fold}/{s.name}", trains_on=f"fold <> {fold} AND ({s.trains_on})"
        )
        for s, fold in product(specs, range(folds))
    ]


def _evaluate_leaves(
    examples: DataFrame, specs: Sequence[TreeSpec], folds: int
) -> DataFrame:
    nodes = fit_trees(examples, _build_fold_specs(specs, folds))
    return _evaluate_nodes(nodes, examples, specs).filter("feature IS NULL")


def _evaluate_nodes(
    nodes: DataFrame, examples: DataFrame, specs: Sequence[TreeSpec]
) -> DataFrame:
    """Return the fold trees' nodes with counts of held-out rows and correct predictions."""
    features = list(
        dict.fromkeys(feature for spec in specs for feature in spec.features)
    )
    nodes = nodes.filter("tree RLIKE '^[0-9]+/'")
    test_df = replicate_per_tree(
        examples.select("fold", "label", *features), [spec.name for spec in specs]
    )
    test_df = test_df.withColumn("tree", expr("concat(fold, '/', tree)"))
    return count_node_visits(
        nodes, Predictor(nodes, features).tally(test_df)
    ).selectExpr(
        *nodes.columns,
        "int(substring_index(tree, '/', 1)) AS fold",
        "substring(tree, instr(tree, '/') + 1) AS name",
        "passed1",
        "passed0 + passed1 AS n_test",
        "if(prediction = 1, passed1, passed0) AS n_correct",
    )


def _compute_bin_edges(
    examples: DataFrame, features: Sequence[str], max_edges: int
) -> dict[str, list[float]]:
    """Return up to `max_edges` edges per feature, from the finest evenly spaced quantiles that fit.

    Counts are skewed toward a few small values, so a fixed number of quantiles would produce
    mostly duplicate edges.
    """
    quantiles = defaultdict(list)
    for feature, _, value in estimate_quantile_cuts(
        examples, features, _MAX_QUANTILE_BINS
    ).collect():
        quantiles[feature].append(value)
    bin_edges = {}
    for feature in features:
        values, stride = sorted(quantiles[feature], reverse=True), 1
        while len(set(values[::stride])) > max_edges:
            stride += 1
        bin_edges[feature] = [
            value + 0.5 for value in sorted(set(values[::stride])) or [0]
        ]
    return bin_edges
