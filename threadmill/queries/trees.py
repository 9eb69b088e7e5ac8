"""Decision trees that predict a reputation above 180, with evaluation and reporting queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadmill.functions.impurity import CRITERIA, impurity
from threadmill.functions.literals import string, string_array
from threadmill.operators import activity, baskets
from threadmill.operators.activity import (
    ALL_FEATURES,
    CORE_FEATURES,
    class_name_sql,
    with_label,
)
from threadmill.operators.trees import diagram, report, tune
from threadmill.operators.trees.fit import (
    NODE_COLUMNS,
    TreeSpec,
    fit_trees,
    score_root_splits,
)
from threadmill.operators.trees.predict import Predictor, replicate_per_tree
from threadmill.plans.reputation import (
    CORE_TREES,
    EXTENDED_TREES,
    retrain_by_delivery,
    store_trees,
)
from threadmill.queries.activity import activity_matrix, activity_matrix_extended
from threadmill.queries.inputs import read_forum_tables, read_questions_and_tags
from threadmill.runtime import materialize
from threadmill.schema import POSTS, USERS
from threadmill.sources.database import Database
from threadmill.sources.exports import read_export, read_exports

BINNED_TREE = "tree_binned"
TUNED_TREE = "tree_tuned_holdout"
TUNED_SETTINGS = "tree_tuned_settings"

_NUM_FOLDS = 5
_GINI, _ENTROPY = _BOTH = [
    TreeSpec(criterion, CORE_FEATURES, criterion) for criterion in CRITERIA
]
_EXTENDED_TREE_SPECS = [replace(spec, features=ALL_FEATURES) for spec in _BOTH]


def tree_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpruned tree on post, comment and badge counts using Gini impurity."""
    return fit_trees(_build_examples(spark, data_dir), [_GINI]).select(*NODE_COLUMNS)


def tree_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpruned tree on post, comment and badge counts using entropy."""
    return fit_trees(_build_examples(spark, data_dir), [_ENTROPY]).select(*NODE_COLUMNS)


def tree_root_split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate root split on each of the five features by both criteria."""
    return score_root_splits(_build_extended_examples(spark, data_dir), ALL_FEATURES)


def score_probe_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each probe user's class and class probabilities with both three-feature trees."""
    predictor = Predictor(
        fit_trees(_build_examples(spark, data_dir), _BOTH), CORE_FEATURES
    )
    probes = replicate_per_tree(read_export(spark, data_dir, "probe_users"), CRITERIA)
    return predictor.predict(probes).selectExpr(
        "probe_id", "tree AS criterion", "leaf_id", "p0", "p1", "prediction"
    )


def tree_node_report_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a tree on the first delivery's users, and report node stats for later users."""
    tables = read_forum_tables(spark, data_dir, activity.CORE_TABLES)
    deliveries = tables[USERS.name].select("user_id", "delivery_no")
    users = materialize(
        with_label(activity.build_activity_matrix(tables)).join(deliveries, "user_id")
    )

    fitted = fit_trees(users.filter("delivery_no = 1"), [_GINI])
    nodes = store_trees(Database.scratch(spark), fitted, [_GINI.name])
    new_users = replicate_per_tree(users.filter("delivery_no <> 1"), [_GINI.name])
    node_visits = report.count_node_visits(
        nodes, Predictor(nodes, CORE_FEATURES).tally(new_users)
    )
    return node_visits.selectExpr(
        "node_id",
        "feature",
        "threshold",
        "class_name",
        "n_rows AS n_old",
        "passed0 + passed1 AS n_new",
        "passed1 AS n_new_class1",
        f"{impurity('criterion', 'passed0', 'passed1')} AS new_impurity",
    )


def tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post, comment and badge count ranges for each leaf of the Gini tree."""
    nodes = fit_trees(_build_examples(spark, data_dir), [_GINI])
    leaves = report.compute_leaf_ranges(
        nodes, {f: f.removeprefix("num_") for f in CORE_FEATURES}
    )
    return leaves.selectExpr(
        "* EXCEPT (tree, prediction)", class_name_sql("prediction")
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance for both five-feature trees."""
    nodes = fit_trees(_build_extended_examples(spark, data_dir), _EXTENDED_TREE_SPECS)
    importance = report.compute_feature_importance(nodes, CRITERIA, ALL_FEATURES)
    return importance.withColumnRenamed("tree", "criterion")


def compare_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four reputation trees by size and training set classification metrics."""
    specs = CORE_TREES + EXTENDED_TREES
    feature_counts = ", ".join(f"'{spec.name}', {len(spec.features)}" for spec in specs)
    nodes = fit_trees(_build_extended_examples(spark, data_dir), specs)
    return report.summarize_trees(
        nodes.selectExpr("*", f"map({feature_counts})[tree] AS n_features"),
        ["n_features", "criterion"],
    )


def tree_diagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Graphviz DOT statement for each node of the four reputation trees."""
    nodes = fit_trees(
        _build_extended_examples(spark, data_dir), CORE_TREES + EXTENDED_TREES
    )
    labeled_nodes = nodes.selectExpr("*", class_name_sql("prediction"))
    return diagram.with_dot_statements(labeled_nodes).select(
        "tree", "node_id", "depth", "dot"
    )


def tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the accuracy of both three-feature trees over five folds split by user id."""
    fold_metrics = tune.cross_validate(
        _build_examples_with_folds(spark, data_dir), _BOTH, _NUM_FOLDS
    )
    return fold_metrics.withColumnRenamed("name", "criterion")


def tree_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold calibration of both three-feature trees in probability bins of 0.1."""
    bins = tune.compute_calibration(
        _build_examples_with_folds(spark, data_dir), _BOTH, _NUM_FOLDS
    )
    return bins.withColumnRenamed("name", "criterion")


def tree_min_split_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five-feature Gini tree's size and training accuracy per minimum split size."""
    nodes = fit_trees(
        _build_extended_examples(spark, data_dir), _EXTENDED_TREE_SPECS[:1]
    )
    pruned = report.prune_trees(
        nodes, [(min_split, None) for min_split in (10, 100, 1000, 10000)]
    )
    return report.summarize_trees(pruned, ["min_split"]).selectExpr(
        "min_split",
        "n_nodes",
        "n_leaves",
        "max_depth",
        "true_pos + true_neg AS n_correct",
        "accuracy",
    )


def tree_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree (max depth 8) on binary features for the vocabulary tags each user asked about."""
    tables = read_forum_tables(spark, data_dir, [USERS.name, POSTS.name])
    questions, tag_names = read_questions_and_tags(spark, data_dir)
    vocabulary = baskets.build_vocabulary(tag_names)
    question_baskets = baskets.build_question_baskets(questions, vocabulary)
    asker_baskets = baskets.build_asker_baskets(question_baskets, tables[POSTS.name])

    features = {f"tag_{index}": tag for index, tag in enumerate(vocabulary)}
    flags = [
        f"if(array_contains(items, {string(t)}), 1, 0) AS {f}"
        for f, t in features.items()
    ]
    users = activity.select_study_users(tables[USERS.name]).join(
        asker_baskets, "user_id", "left"
    )
    spec = TreeSpec("tags", list(features), max_depth=8)
    tag_name_expr = (
        f"{string_array(vocabulary)}[int(substring_index(feature, '_', -1))]"
    )
    examples = (
        users.groupBy("label", "items").count().selectExpr("label", "count", *flags)
    )
    nodes = fit_trees(examples, [spec], weight="count")
    return nodes.withColumn("feature", expr(tag_name_expr)).select(*NODE_COLUMNS)


def retrain_after_deliveries(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Refit both three-feature trees after each delivery and list probes whose class changed."""
    exports = read_exports(spark, data_dir, activity.CORE_TABLES)
    probes = read_export(spark, data_dir, "probe_users")
    return retrain_by_delivery(db or Database.scratch(spark), exports, probes)


def tree_binned(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Store a tree (max depth 10, up to 32 thresholds per feature) and score its training users."""
    db = db or Database.scratch(spark)
    examples = materialize(_build_extended_examples(spark, data_dir))
    spec = TreeSpec(BINNED_TREE, ALL_FEATURES, max_depth=10)
    nodes = store_trees(db, tune.fit_binned_tree(examples, spec), [spec.name])
    scores = Predictor(nodes, ALL_FEATURES).predict(
        replicate_per_tree(examples, [spec.name])
    )
    return scores.select("user_id", "label", "leaf_id", "p1", "prediction")


def tree_tuned_holdout(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Tune and store a tree on 80% of the users, then score the 20% holdout set."""
    examples = materialize(_build_extended_examples(spark, data_dir))
    holdout_filter = f"pmod(user_id, {_NUM_FOLDS}) = 0"
    name = TUNED_TREE
    training = examples.filter(f"NOT {holdout_filter}")
    fitted, trials = tune.tune_tree(training, name, ALL_FEATURES, "user_id")

    db = db or Database.scratch(spark)
    db.replace_table(TUNED_SETTINGS, trials)
    predictor = Predictor(store_trees(db, fitted, [name]), ALL_FEATURES)
    scores = predictor.predict(
        replicate_per_tree(examples.filter(holdout_filter), [name])
    )
    return scores.select("user_id", "label", "p1", "prediction").fillna(0)


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(activity_matrix(spark, data_dir))


def _build_examples_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    fold_expr = f"int(pmod(user_id, {_NUM_FOLDS})) AS fold"
    return materialize(_build_examples(spark, data_dir).selectExpr("*", fold_expr))


def _build_extended_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(activity_matrix_extended(spark, data_dir))
