import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.compare import collect_rows, run_sql
from tests.costs import stage_rows
from threadmill.functions.impurity import CRITERIA
from threadmill.operators.activity import class_name_sql
from threadmill.operators.trees import diagram, report, tune
from threadmill.operators.trees.fit import MAX_VALUES_PER_TASK, TreeSpec, fit_trees
from threadmill.operators.trees.predict import Predictor, replicate_per_tree
from threadmill.queries import activity_sql, trees, trees_sql

FEATURES = ("a", "b", "c")

# Rows are (a, b, label); the expected values are the splits by node.
SPLIT_CASES = {
    "ten rows split": ([(0, 0, 0)] * 9 + [(1, 0, 1)], {"T": ("a", 0.5)}),
    "nine rows do not": ([(0, 0, 0)] * 8 + [(1, 0, 1)], {}),
    "leaves of one class stay": (
        [(0, 0, 0)] * 10 + [(1, 0, 0)] * 6 + [(1, 0, 1)] * 4,
        {"T": ("a", 0.5)},
    ),
    "midpoints are local": (
        [(0, 0, 0), (0, 10, 1)] * 6 + [(1, 2, 0), (1, 10, 0)] * 20,
        {"T": ("a", 0.5), "TL": ("b", 5.0)},
    ),
    "no gain still splits, on the earlier feature": (
        [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)] * 5,
        {"T": ("a", 0.5), "TL": ("b", 0.5), "TR": ("b", 0.5)},
    ),
    "a tie goes to the lower threshold": (
        [(0, 0, 0), (1, 0, 1), (2, 0, 0)] * 4,
        {"T": ("a", 0.5)},
    ),
    "constant features": ([(3, 3, 0), (3, 3, 1)] * 5, {}),
}


def create_examples_df(spark, rows):
    return spark.createDataFrame(rows, "a bigint, b bigint, c bigint, label int")


def generate_noisy_rows(num_rows, seed=3, spread=12):
    rng = random.Random(seed)
    vectors = [
        (rng.randrange(-2, spread), int(rng.expovariate(0.5)), rng.randrange(2) << 40)
        for _ in range(num_rows)
    ]
    return [
        (a, b, c, int(rng.random() < (a + b) / (spread + 4))) for a, b, c in vectors
    ]


def nodes_to_dicts(nodes_df):
    nodes_by_tree = defaultdict(dict)
    for n in nodes_df.collect():
        feature_index = n.feature and FEATURES.index(n.feature)
        nodes_by_tree[n.tree][n.node_id] = (
            feature_index,
            n.threshold,
            n.n_class0,
            n.n_class1,
        )
    return nodes_by_tree


def labelled_users(folder):
    """Return `{user_id: (*counts, label)}` with the five activity counts, computed in DuckDB."""
    return {row[0]: row[1:7] for row in run_sql(activity_sql.LABELLED_USERS, folder)[1]}


@pytest.mark.parametrize(
    "task_values", [0, MAX_VALUES_PER_TASK], ids=["by level", "in tasks"]
)
def test_splits_match_hand_computed_cases(spark, task_values):
    rows = [
        (name, *row)
        for name, (case_rows, _) in SPLIT_CASES.items()
        for row in case_rows
    ]
    train_df = spark.createDataFrame(rows, "name string, a int, b int, label int")
    specs = [
        TreeSpec(name, ["a", "b"], trains_on=f"name = '{name}'") for name in SPLIT_CASES
    ]
    nodes = fit_trees(train_df, specs, task_values=task_values).collect()

    for name, (_, expected) in SPLIT_CASES.items():
        splits = [n for n in nodes if n.tree == name and n.feature]
        assert {n.node_id: (n.feature, n.threshold) for n in splits} == expected, name
    (tied_leaf,) = [n for n in nodes if n.tree == "constant features"]
    assert (tied_leaf.impurity, tied_leaf.prediction) == (0.5, 0)


@pytest.mark.parametrize(
    "task_values", [120, MAX_VALUES_PER_TASK], ids=["several levels", "one level"]
)
def test_trees_match_brute_force(spark, task_values):
    rows = generate_noisy_rows(500)
    specs = [TreeSpec(criterion, FEATURES, criterion) for criterion in CRITERIA]
    specs.append(TreeSpec("short", FEATURES[:2], min_split=2, max_depth=3))
    fitted_trees = nodes_to_dicts(
        fit_trees(create_examples_df(spark, rows), specs, task_values=task_values)
    )
    assert fitted_trees == {
        "gini": brute_force.tree(rows, "gini"),
        "entropy": brute_force.tree(rows, "entropy"),
        "short": brute_force.tree(
            [(a, b, y) for a, b, _, y in rows], min_split=2, max_depth=3
        ),
    }


def test_fit_does_not_retain_training_data_copy_per_level(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    rows = [(a, 0, 0, a % 2) for a in range(60)]
    spec = TreeSpec("chain", FEATURES, max_depth=4)
    nodes_df = fit_trees(create_examples_df(session, rows), [spec], task_values=30)
    assert nodes_to_dicts(nodes_df) == {"chain": brute_force.tree(rows, max_depth=4)}

    checkpoint_tables = [pq.read_table(file) for file in tmp_path.rglob("*.parquet")]
    assert (
        0
        < sum(len(table) for table in checkpoint_tables if "x" in table.column_names)
        <= len(rows)
    )


def test_fit_and_predict_handle_very_deep_tree(spark):
    rows = [(a, 0, 0, a % 2) for a in range(90)]
    expected = brute_force.tree(rows)
    nodes_df = fit_trees(create_examples_df(spark, rows), [TreeSpec("chain", FEATURES)])
    assert (
        nodes_to_dicts(nodes_df) == {"chain": expected} and max(map(len, expected)) > 70
    )

    scores_df = Predictor(nodes_df, FEATURES).predict(
        replicate_per_tree(create_examples_df(spark, rows), ["chain"])
    )
    expected_leaves = [(row[0], brute_force.find_leaf(expected, row)) for row in rows]
    assert collect_rows(scores_df, "a", "leaf_id") == expected_leaves


def test_scores_are_null_for_null_features_or_unfitted_tree(spark, either_join):
    nodes_df = fit_trees(
        create_examples_df(spark, [(0, 0, 0, 0), (4, 0, 0, 1)] * 5),
        [TreeSpec("t", FEATURES)],
    )
    probes_df = create_examples_df(
        spark, [(2, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (9, None, 0, 0)]
    )
    scores_df = Predictor(nodes_df, FEATURES).predict(
        replicate_per_tree(probes_df, ["t", "unfitted"])
    )
    assert collect_rows(
        scores_df.filter("tree = 't'"), "a", "leaf_id", "p0", "p1", "prediction"
    ) == [
        (2, "TL", 1.0, 0.0, 0),
        (2, "TL", 1.0, 0.0, 0),
        (3, "TR", 0.0, 1.0, 1),
        (9, None, None, None, None),
    ]
    assert (
        collect_rows(scores_df.filter("tree = 'unfitted'"), "leaf_id") == [(None,)] * 4
    )
    with pytest.raises(ValueError, match="also split on"):
        Predictor(nodes_df, ["b"])


@pytest.mark.parametrize(
    "row, fault", [((None, 0, 0, 1), "feature"), ((0, 0, 0, 2), "label")]
)
def test_invalid_training_rows_are_rejected(spark, row, fault):
    with pytest.raises(Exception, match=f"A {fault}"):
        fit_trees(create_examples_df(spark, [row]), [TreeSpec("t", FEATURES)])


def test_pruning_matches_fitting_with_stricter_limits(spark):
    rows = generate_noisy_rows(400)
    nodes_df = fit_trees(create_examples_df(spark, rows), [TreeSpec("t", FEATURES)])
    for min_split, max_depth in [(60, 3), (10, 0), (401, 9)]:
        expected = brute_force.tree(rows, min_split=min_split, max_depth=max_depth)
        assert nodes_to_dicts(
            report.prune_trees(nodes_df, [(min_split, max_depth)])
        ) == {"t": expected}


def test_zero_gain_splits_have_zero_feature_importance(spark):
    rows = [
        (a, 0, 0, label)
        for a in (0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 2)
        for label in (0, 0, 1)
    ]
    nodes_df = fit_trees(
        create_examples_df(spark, rows), [TreeSpec(c, FEATURES, c) for c in CRITERIA]
    )
    importance_df = report.compute_feature_importance(nodes_df, CRITERIA, ["a"])
    assert collect_rows(importance_df, "n_splits", "importance") == [(2, 0.0), (2, 0.0)]


def test_binned_tree_respects_max_thresholds_and_has_exact_counts(spark):
    train_df = create_examples_df(spark, generate_noisy_rows(3000, spread=900))
    nodes_df = tune.fit_binned_tree(
        train_df, TreeSpec("t", FEATURES, max_depth=10), max_thresholds=8
    )
    threshold_counts_df = (
        nodes_df.select("feature", "threshold").distinct().groupBy("feature").count()
    )
    assert dict(collect_rows(threshold_counts_df))["a"] == 8

    visits_df = report.count_node_visits(
        nodes_df,
        Predictor(nodes_df, FEATURES).tally(replicate_per_tree(train_df, ["t"])),
    )
    assert visits_df.filter(
        "passed0 <> n_class0 OR passed1 <> n_class1 OR depth > 10"
    ).isEmpty()


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_binned_tree_accuracy_is_comparable_to_shallow_exact_tree(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    users = labelled_users(folder)
    scores = trees.tree_binned(spark, folder).collect()
    assert sorted(score.user_id for score in scores) == sorted(users)

    labels_by_leaf = defaultdict(list)
    leaves_by_vector = defaultdict(set)
    for score in scores:
        labels_by_leaf[score.leaf_id].append(users[score.user_id][-1])
        leaves_by_vector[users[score.user_id][:-1]].add(score.leaf_id)
    assert all(len(leaf_ids) == 1 for leaf_ids in leaves_by_vector.values())
    assert all(
        s.p1 == sum(labels_by_leaf[s.leaf_id]) / len(labels_by_leaf[s.leaf_id])
        for s in scores
    )

    rows = list(users.values())
    baseline = brute_force.accuracy(brute_force.tree(rows, max_depth=3), rows)
    assert sum(s.prediction == s.label for s in scores) / len(scores) >= baseline - 0.01


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_tuned_tree_generalizes_to_holdout_users(spark, request, folder):
    folder = request.getfixturevalue(folder)
    users = labelled_users(folder)
    scores = trees.tree_tuned_holdout(spark, folder).collect()
    holdout_users = {user_id: row for user_id, row in users.items() if user_id % 5 == 0}
    assert sorted(score.user_id for score in scores) == sorted(holdout_users)
    assert all(score.prediction == (score.p1 > 0.5) for score in scores)

    shallow_tree = brute_force.tree(
        [row for user_id, row in users.items() if user_id % 5], max_depth=3
    )
    baseline = brute_force.accuracy(shallow_tree, list(holdout_users.values()))
    accuracy = sum(s.prediction == s.label for s in scores) / len(scores)
    assert accuracy >= baseline - 1.5 / math.sqrt(len(scores))


def test_tuning_selects_small_tree_for_noisy_labels(spark):
    rng = random.Random(5)
    labels = [int((a >= 1000) != (rng.random() < 0.2)) for a in range(2000)]
    rows = [(a, rng.randrange(50), 0, label) for a, label in enumerate(labels)]
    nodes_df, trials_df = tune.tune_tree(
        create_examples_df(spark, rows), "tuned", FEATURES, key="a"
    )
    assert trials_df.count() == 48 and trials_df.filter("chosen").count() == 1
    tuned_tree = nodes_to_dicts(nodes_df)["tuned"]
    assert (
        tuned_tree["T"][:2] == (0, pytest.approx(1000, abs=20)) and len(tuned_tree) < 40
    )


def test_cross_validation_aggregates_identical_feature_vectors(spark, no_broadcast):
    feature_exprs = [
        f"if(id % 2 = 0, 0, id % {spread}) AS {f}"
        for f, spread in zip(FEATURES, (3, 5, 7))
    ]
    label_and_fold_exprs = ["int(id % 3 = 0) AS label", "int(id % 11 % 2) AS fold"]
    users_df = spark.range(200_000).selectExpr(*feature_exprs, *label_and_fold_exprs)
    with stage_rows(spark) as stages:
        folds = tune.cross_validate(
            users_df, [TreeSpec("t", FEATURES)], folds=2
        ).collect()
    assert sum(fold.n_test for fold in folds) == 200_000
    assert max(stage.shuffled for stage in stages) < 5000


def test_deep_tree_diagram_is_not_truncated(spark, tmp_path):
    rows = [(a, 0, 0, a % 2) for a in range(30)]
    nodes_df = fit_trees(
        create_examples_df(spark, rows), [TreeSpec("t", FEATURES, min_split=2)]
    )
    assert not nodes_df.filter("depth > 20").isEmpty()
    dot_df = diagram.build_dot_document(
        nodes_df.selectExpr("*", class_name_sql("prediction"))
    )
    dot_df.write.text(str(tmp_path / "tree"))
    text = "".join(part.read_text() for part in sorted(tmp_path.glob("tree/part-*")))
    assert text.startswith("digraph") and text.endswith("}\n")
    assert text.count("fillcolor") == nodes_df.count()


def test_renders_tree_as_dot(spark):
    rows = [(0, 0, 0, 0)] * 8 + [(1, 0, 0, 1)] * 3 + [(1, 0, 0, 0)]
    nodes_df = fit_trees(create_examples_df(spark, rows), [TreeSpec("t", FEATURES)])
    lines = diagram.build_dot_document(
        nodes_df.selectExpr("*", class_name_sql("prediction"))
    ).collect()
    assert [line for (line,) in lines] == [
        "digraph tree {",
        "node [shape=box, style=filled];",
        r'T [label="a <= 0.5\ngini = 0.375\nrows = 12 (9, 3)\nat most 180",'
        ' fillcolor="#d95f027f"];',
        r'TL [label="gini = 0.000\nrows = 8 (8, 0)\nat most 180", fillcolor="#d95f02ff"];'
        ' T -> TL [label="yes"];',
        r'TR [label="gini = 0.375\nrows = 4 (1, 3)\nabove 180", fillcolor="#1b9e777f"];'
        ' T -> TR [label="no"];',
        "}",
    ]


def test_diagrams_include_every_node_of_all_four_trees(spark, odd_dir):
    query = f"""WITH RECURSIVE {trees_sql.build_reputation_tree_ctes(3, 5)}
        SELECT 'tree_' || criterion || if(variant = 5, '_extended', ''), node_id, feature,
               threshold, n_class0, n_class1 FROM nodes"""
    expected = run_sql(query, odd_dir)[1]
    dot_by_node = {
        (d.tree, d.node_id): d.dot
        for d in trees.tree_diagrams(spark, odd_dir).collect()
    }
    assert len(dot_by_node) == len(expected)
    for tree, node_id, feature, threshold, n0, n1 in expected:
        assert f"({n0}, {n1})" in dot_by_node[tree, node_id]
        assert (f"{feature} <= {threshold}" in dot_by_node[tree, node_id]) == bool(
            feature
        )


@pytest.mark.parametrize("scored", [trees.tree_binned, trees.tree_tuned_holdout])
def test_empty_input_produces_no_scores(spark, empty_dir, scored):
    assert scored(spark, empty_dir).isEmpty()
