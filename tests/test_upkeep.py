"""Tests that compare the output table refresh jobs with plain Python reference implementations."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests import brute_force
from tests.builders import open_database, read_rows
from tests.compare import assert_same_rows, collect_rows
from threadmill import cli
from threadmill.functions.impurity import CRITERIA
from threadmill.operators.activity import ACTIVITIES, CORE_FEATURES, CORE_TABLES
from threadmill.queries import activity, products, tags, trees
from threadmill.schema import FORUM_TABLES


@pytest.fixture(params=["odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def replay_deliveries(folder, table_names):
    """Yield each delivery number and the running `{table: {key: record}}` state, which callers may mutate."""
    tables = {name: {} for name in FORUM_TABLES if name in table_names}
    raw_records = {
        name: sorted(read_rows(folder, name), key=lambda r: r["seq_no"])
        for name in tables
    }
    for delivery_no in sorted(
        {record["delivery_no"] for rows in raw_records.values() for record in rows}
    ):
        existing_keys = {name: set(rows) for name, rows in tables.items()}
        for name in tables:
            batch = [
                record
                for record in raw_records[name]
                if record["delivery_no"] == delivery_no
            ]
            tables[name].update(brute_force.insert_records(existing_keys, name, batch))
        yield delivery_no, tables


def build_expected_matrix(tables):
    activity_counts = [
        Counter(
            r[column] if name == "votes" else r[column] or 0
            for r in tables[name].values()
        )
        for name, (column, _) in ACTIVITIES.items()
        if name in tables
    ]
    return [
        (
            user_id,
            min(user["reputation"], 2**31 - 1),
            *(counts[user_id] for counts in activity_counts),
        )
        for user_id, user in tables["user_info"].items()
        if (user["reputation"] or 0) > 110
    ]


def test_matrix_matches_reference_after_each_load_delete_and_compaction(spark, folder):
    delete_requests = read_rows(folder, "delete_requests")
    expected = []
    for delivery_no, tables in replay_deliveries(folder, FORUM_TABLES):
        expected += [
            (delivery_no, "load", *row) for row in build_expected_matrix(tables)
        ]
        for name, spec in FORUM_TABLES.items():
            keys_to_delete = {request.get(spec.key) for request in delete_requests}
            tables[name] = {
                key: row
                for key, row in tables[name].items()
                if key not in keys_to_delete
                and all(
                    (row[column] or 0) in tables[parent]
                    for parent, column in spec.parents.items()
                )
            }
        for phase in ("delete", "compact"):
            expected += [
                (delivery_no, phase, *row) for row in build_expected_matrix(tables)
            ]
    assert_same_rows(
        activity.matrix_after_compaction(spark, folder).collect(), expected
    )


def test_reports_prediction_changes_after_each_retraining(spark, folder, db):
    probe_rows = read_rows(folder, "probe_users")
    probes = [
        (probe["probe_id"], [probe[feature] for feature in CORE_FEATURES])
        for probe in probe_rows
    ]
    expected, latest_scores, node_counts = [], {}, {}
    for delivery_no, tables in replay_deliveries(folder, CORE_TABLES):
        users = [
            (*counts, int(reputation > 180))
            for _, reputation, *counts in build_expected_matrix(tables)
        ]
        for criterion in CRITERIA if users else []:
            nodes = brute_force.tree(users, criterion)
            node_counts[f"tree_{criterion}_after_{delivery_no}"] = len(nodes)
            for probe_index, (probe_id, counts) in enumerate(
                p for p in probes if None not in p[1]
            ):
                *_, n0, n1 = nodes[brute_force.find_leaf(nodes, counts)]
                old = latest_scores.get((criterion, probe_index), (None, None))
                new = n1 / (n0 + n1), int(n1 > n0)
                expected += [(delivery_no, criterion, probe_id, *old, *new)] * (
                    old[1] != new[1]
                )
                latest_scores[criterion, probe_index] = new
    assert_same_rows(
        trees.retrain_after_deliveries(spark, folder, db).collect(), expected
    )
    assert {name: db.product(name).count() for name in node_counts} == node_counts


def test_refresh_reports_added_kept_and_dropped_tag_rules(spark, folder, db):
    tag_rows = sorted(read_rows(folder, "tag_names"), key=lambda row: row["seq_no"])[
        :100
    ]
    vocabulary = [
        tag for tag in dict.fromkeys(row["tag_name"] for row in tag_rows) if tag
    ]
    old_baskets = [
        (
            f"id {q['post_id']}",
            {t for t in vocabulary if f"<{t}>" in (q["tag_list"] or "")},
        )
        for q in read_rows(folder, "question_posts")
    ]
    added_baskets = [
        (label, {tag for tag, flag in zip(vocabulary, flags) if flag == "1"})
        for label, flags in tags.export_tag_matrix(spark, folder).collect()
    ]
    deleted = {f"id {r['post_id']}" for r in read_rows(folder, "delete_requests")} - {
        "id None"
    }
    matrices = [
        [b for _, b in old_baskets],
        [b for label, b in old_baskets + added_baskets if label not in deleted],
    ]

    def compute_rule_metrics(baskets, antecedent, consequent):
        n_antecedent, n_consequent, support_count = (
            sum(items <= basket for basket in baskets)
            for items in (antecedent, consequent, antecedent | consequent)
        )
        meets_thresholds = (
            support_count > 0
            and 100 * support_count >= len(baskets)
            and 20 * support_count >= n_antecedent
        )
        lift = (
            len(baskets) * support_count / (n_antecedent * n_consequent)
            if n_antecedent * n_consequent
            else None
        )
        return (
            meets_thresholds,
            support_count,
            support_count / n_antecedent if n_antecedent else None,
            lift,
        )

    frequent_itemsets, expected = [frozenset()], []
    for itemset in frequent_itemsets:
        for tag in (tag for tag in vocabulary if all(tag > other for other in itemset)):
            supports = (
                Fraction(sum(itemset | {tag} <= b for b in m), len(m) or 1)
                for m in matrices
            )
            frequent_itemsets += [itemset | {tag}] * (max(supports) >= Fraction(1, 100))
        for lhs in (
            set(c) for n in range(1, len(itemset)) for c in combinations(itemset, n)
        ):
            meets_thresholds, *metric_pairs = zip(
                *(
                    compute_rule_metrics(baskets, lhs, itemset - lhs)
                    for baskets in matrices
                )
            )
            status = {(0, 1): "added", (1, 0): "dropped", (1, 1): "kept"}.get(
                meets_thresholds
            )
            rule_sides = ["|".join(sorted(side)) for side in (lhs, itemset - lhs)]
            expected += [(*rule_sides, status, *sum(metric_pairs, ()))] * (
                status is not None
            )

    assert_same_rows(tags.refresh_tag_rules(spark, folder, db).collect(), expected)
    assert db.read("tag_matrix").count() == len(matrices[1])
    current_rules = sorted(
        (a, c, new_count)
        for a, c, status, _, new_count, *_ in expected
        if status != "dropped"
    )
    assert (
        collect_rows(db.read("tag_rules"), "antecedent", "consequent", "support_count")
        == current_rules
    )


def test_report_outputs_persist_and_preserve_unrelated_files(spark, odd_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    db = open_database(spark, str(tmp_path))
    for report in ("export_tag_matrix", "keep_report_products"):
        db_args = ["--location", db.location, "--database", db.name]
        cli.main(["report", report, "--input", odd_dir, *db_args])
    outputs = {
        (r.product, r.item): r
        for r in products.list_saved_outputs(spark, str(tmp_path)).collect()
    }

    assert (tmp_path / "notes.txt").read_text() == "keep me"
    flags = [row.flags for row in tags.export_tag_matrix(spark, odd_dir).collect()]
    matrix_stats = [row for row in outputs.values() if row.product == "tag_matrix"]
    assert {row.n_rows for row in matrix_stats} == {len(flags)}
    assert sorted(row.n_true for row in matrix_stats) == sorted(
        c.count("1") for c in zip(*flags)
    )

    max_depth, min_split = (
        int(outputs["settings", s].setting_value) for s in ("max_depth", "min_split")
    )
    assert outputs["settings", "criterion"].setting_value in CRITERIA
    assert (
        outputs["tree_binned", "T"].n_rows > outputs["tree_tuned_holdout", "T"].n_rows
    )
    for node in (row for row in outputs.values() if row.feature):
        left, right = (outputs[node.product, node.item + side] for side in "LR")
        assert left.n_rows + right.n_rows == node.n_rows
        assert left.n_true + right.n_true == node.n_true
        assert (
            node.product == "tree_binned"
            or len(node.item) <= max_depth
            and node.n_rows >= min_split
        )


def test_empty_input_produces_no_report_output_rows(spark, empty_dir, db):
    assert products.keep_report_products(spark, empty_dir, db).collect() == []
