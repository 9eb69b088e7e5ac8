"""End-to-end job tests, run through the CLI on a folder of CSV files."""

import csv

import pytest

from tests import brute_force
from tests.builders import (
    SMALL_FORUM_KEYS,
    SMALL_FORUM_MATRIX,
    read_rows,
    small_forum,
    write_exports,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    stored_keys,
    collect_values,
)
from threadmill import cli
from threadmill.functions.impurity import CRITERIA
from threadmill.operators.activity import ALL_FEATURES
from threadmill.operators.trees.fit import NODE_COLUMNS
from threadmill.plans import analyses
from threadmill.plans.matrix import STORED_MATRIX
from threadmill.plans.reputation import STANDARD_PROBES
from threadmill.queries import activity_sql, tags_sql, trees_sql
from threadmill.schema import FORUM_TABLES
from threadmill.sources.database import Database


def write_csv_file(path, header, rows, encoding="utf-8"):
    with path.open("w", newline="", encoding=encoding, errors="replace") as file:
        csv.writer(file).writerows([header, *rows])


def write_csv_inputs(folder, data_dir):
    def read_in_file_order(name):
        return sorted(read_rows(data_dir, name), key=lambda row: row["seq_no"])

    for name, spec in FORUM_TABLES.items():
        rows = [
            [row[column] for column in spec.columns] for row in read_in_file_order(name)
        ]
        write_csv_file(folder / f"{name}.csv", spec.columns, rows)
    tags = [(row["seq_no"], row["tag_name"]) for row in read_in_file_order("tag_names")]
    write_csv_file(folder / "tag_names.csv", ["Rank", "Tag"], tags)
    questions = [
        (row["tag_list"], row["post_id"])
        for row in read_rows(data_dir, "question_posts")
    ]
    write_csv_file(folder / "question_posts.csv", ["Tags", "Id"], questions, "cp1252")


@pytest.fixture
def run(db):
    """Return a function that runs a CLI command on the test database and then reopens it."""

    def run_command(*args):
        cli.main([*map(str, args), "--database", db.name, "--location", db.location])
        return Database(db.spark, db.name, db.location)

    return run_command


def assert_trees_and_probes_equal_brute_force(db, data_dir):
    users = [row[1:-1] for row in run_sql(activity_sql.LABELLED_USERS, data_dir)[1]]
    expected_scores = []
    for criterion in CRITERIA:
        stored_tree = db.read(f"tree_{criterion}_extended")
        assert collect_rows(
            stored_tree, "node_id", "feature", "threshold", "n_class0", "n_class1"
        ) == sorted(
            (
                node_id,
                None if feature_index is None else ALL_FEATURES[feature_index],
                *rest,
            )
            for node_id, (feature_index, *rest) in brute_force.tree(
                users, criterion
            ).items()
        )
        nodes = brute_force.tree([(*user[:3], user[-1]) for user in users], criterion)
        for probe_id, counts in STANDARD_PROBES.items():
            *_, n0, n1 = nodes[leaf := brute_force.find_leaf(nodes, counts)]
            probabilities = n0 / (n0 + n1), n1 / (n0 + n1)
            expected_scores.append(
                (criterion, probe_id, leaf, *probabilities, int(n1 > n0), len(nodes))
            )
    assert_same_rows(db.read("probe_scores").collect(), expected_scores)


def test_runs_and_reruns_all_analyses_from_csv(run, data_dir, tmp_path, capsys):
    write_csv_inputs(tmp_path, data_dir)
    db = run("run-all", "--input", tmp_path)
    assert "tree_entropy_extended" in capsys.readouterr().out
    assert_matches_sql(db.read("tag_rules"), tags_sql.VOCABULARY_RULES, data_dir)
    assert_matches_sql(
        db.read("activity_matrix_extended"), activity_sql.EXTENDED_MATRIX, data_dir
    )
    assert_matches_sql(
        db.read("tree_gini").select(*NODE_COLUMNS), trees_sql.GINI_TREE, data_dir
    )
    assert len(collect_values(db.read(analyses.STAGE_DURATIONS), "seconds")) == 3
    assert_trees_and_probes_equal_brute_force(db, data_dir)

    row_counts = sorted(
        (name, db.read(name).count()) for name in analyses.OUTPUT_TABLES
    )
    assert ("probe_scores", 6) in row_counts
    assert collect_rows(analyses.run_all(db, str(tmp_path))) == row_counts

    run("draw", "tree_gini", tmp_path / "picture")
    dot_source = "".join(
        part.read_text() for part in sorted(tmp_path.glob("picture/part-*"))
    )
    assert dot_source.count("fillcolor") == db.read("tree_gini").count()


def test_mixed_line_endings_do_not_drop_users(db, tmp_path):
    users = "".join(f"{n},{150 if n < 10 else 500}\n" for n in range(30))
    (tmp_path / "user_info.csv").write_bytes(f"id,reputation\r\n{users}".encode())
    for name in ("posts", "badges", "post_comments"):
        (tmp_path / f"{name}.csv").write_text("header\n")
    assert collect_values(analyses.classify(db, str(tmp_path)), "prediction") == [1] * 6
    assert db.read("user_info").count() == 30


def test_external_matrix_produces_same_rules(run, odd_dir, tmp_path):
    tag_rows = sorted(read_rows(odd_dir, "tag_names"), key=lambda row: row["seq_no"])[
        :100
    ]
    tags = [tag for tag in dict.fromkeys(row["tag_name"] for row in tag_rows) if tag][
        ::-1
    ]
    matrix_rows = [
        [
            ["", 0, 1, 2.5][2 * (f"<{tag}>" in (row["tag_list"] or "")) + n % 2]
            for tag in tags
        ]
        + [n]
        for n, row in enumerate(read_rows(odd_dir, "question_posts"))
    ]
    write_csv_file(
        tmp_path / "given.csv",
        [*(f"태그 '<{tag}>' (0/1)" for tag in tags), "Id"],
        matrix_rows,
    )
    db = run("mine-matrix", tmp_path / "given.csv", "--label", "Id")
    # One tag contains a carriage return; the CSV reader normalizes all line breaks to line feeds.
    sides = ("antecedent", "consequent")
    normalized_sides = ", ".join(
        f"replace({side}, chr(13), chr(10)) AS {side}" for side in sides
    )
    expected_sql = (
        f"SELECT * REPLACE ({normalized_sides}) FROM ({tags_sql.VOCABULARY_RULES})"
    )
    assert_matches_sql(db.read("tag_rules"), expected_sql, odd_dir)
    assert collect_values(db.read("tag_matrix_view"), "Id") == list(
        range(len(matrix_rows))
    )


def test_malformed_export_fails_job_before_writing_rows(run, db, tmp_path):
    write_csv_file(tmp_path / "user_info.csv", ["id", "reputation"], [(1, 200)])
    write_csv_file(tmp_path / "badges.csv", ["id", "user"], [(1, 1), (2, "one")])
    with pytest.raises(
        SystemExit, match="badges.csv: user_id is not an integer: 'one'"
    ):
        run("load", "--input", tmp_path)
    assert not any(stored_keys(db).values())


def test_load_and_maintenance_commands(run, tmp_path):
    folder = write_exports(tmp_path, small_forum())
    assert (
        run("load", "--input", folder, "--quarantine").read("quarantine").count() == 7
    )
    assert stored_keys(run("compact")) == SMALL_FORUM_KEYS
    assert collect_rows(run("refresh-matrix").read(STORED_MATRIX)) == SMALL_FORUM_MATRIX
    with pytest.raises(SystemExit, match="no export named delete_requests"):
        run("delete", "--input", folder)


def test_stream_processes_available_data_for_all_tables_and_terminates(run, tmp_path):
    for name, rows in small_forum().items():
        source_dir = tmp_path / f"{name}.parquet"
        source_dir.mkdir()
        write_exports(source_dir, {name: rows})
    db = run("stream", "matrix", "--input", tmp_path)
    assert stored_keys(db) == SMALL_FORUM_KEYS
    assert collect_rows(db.read(STORED_MATRIX)) == SMALL_FORUM_MATRIX


def test_report_command_writes_all_rows(spark, odd_dir, tmp_path, capsys):
    cli.main(["reports"])
    assert "tag_baskets" in capsys.readouterr().out
    output = str(tmp_path / "baskets")
    cli.main(["report", "tag_baskets", "--input", odd_dir, "--output", output])
    assert_matches_sql(spark.read.parquet(output), tags_sql.BASKETS, odd_dir)
