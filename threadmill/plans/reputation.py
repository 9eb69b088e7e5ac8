"""Train decision trees that predict high reputation from stored forum activity."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from threadmill.functions.impurity import CRITERIA
from threadmill.operators.activity import (
    ALL_FEATURES,
    CORE_FEATURES,
    CORE_TABLES,
    class_name_sql,
    with_label,
)
from threadmill.operators.integrity import Tables
from threadmill.operators.joins import union_by_name
from threadmill.operators.trees.fit import TreeSpec, fit_trees
from threadmill.operators.trees.predict import Predictor, replicate_per_tree
from threadmill.plans.loading import load, load_deliveries
from threadmill.plans.matrix import define_matrix_view
from threadmill.runtime import run_concurrently, materialize, scratch_scope
from threadmill.schema import FORUM_TABLES
from threadmill.sources.database import Database

CORE_MATRIX = "activity_matrix"
EXTENDED_MATRIX = "activity_matrix_extended"
PROBE_SCORES = "probe_scores"
CURRENT_SCORES = "current_probe_scores"
PREDICTION_CHANGES = "prediction_changes"

CORE_TREES = [TreeSpec(f"tree_{c}", CORE_FEATURES, c) for c in CRITERIA]
EXTENDED_TREES = [TreeSpec(f"tree_{c}_extended", ALL_FEATURES, c) for c in CRITERIA]

# Default users to score, as a mapping of probe id to post, comment and badge counts.
STANDARD_PROBES = {1000000: (5, 5, 5), 1000001: (2, 6, 18), 1000002: (6, 3, 10)}

_CHANGE_SCHEMA = (
    "delivery_no int, criterion string, probe_id bigint, "
    "old_p1 double, old_prediction int, p1 double, prediction int"
)


def classify(
    db: Database, exports: Tables, probes: DataFrame | None = None
) -> DataFrame:
    """Load users, posts, comments and badges, fit both three-feature trees, and score probes.

    Creates the `activity_matrix` view and a node table per tree. Writes and returns `probe_scores`.
    """
    load(db, exports)
    nodes = _fit_and_store(db, CORE_MATRIX, CORE_TABLES, CORE_TREES)
    probes = _build_standard_probes(db.spark) if probes is None else probes
    node_counts = nodes.groupBy("tree", "criterion").count()
    with scratch_scope(db.spark):
        scores = Predictor(nodes, CORE_FEATURES).predict(
            replicate_per_tree(probes, get_tree_names(CORE_TREES))
        )
        report = scores.join(node_counts, "tree").selectExpr(
            "criterion",
            "probe_id",
            "leaf_id",
            "p0",
            "p1",
            "prediction",
            "count AS n_nodes",
        )
        return db.replace_table(PROBE_SCORES, report)


def classify_extended(db: Database, exports: Tables) -> DataFrame:
    """Add post history and votes to a loaded forum, and fit both five-feature trees.

    Creates the `activity_matrix_extended` view and a node table per tree, and returns the nodes.
    """
    load(db, exports)
    return _fit_and_store(db, EXTENDED_MATRIX, FORUM_TABLES, EXTENDED_TREES)


def retrain_by_delivery(db: Database, exports: Tables, probes: DataFrame) -> DataFrame:
    """Retrain and store both three-feature trees after each delivery, then rescore all probes.

    Trees are versioned by delivery, e.g. `tree_gini_after_2`. `current_probe_scores` holds the
    latest scores, with identical probes deduplicated and counted in `copies`. Returns the
    `prediction_changes` table, which records the initial prediction and every later change for
    each probe row and criterion.
    """
    probe_key = ["probe_id", *CORE_FEATURES]
    distinct_probes = materialize(
        probes.groupBy(probe_key).agg(count("*").alias("copies"))
    )
    previous_scores = replicate_per_tree(distinct_probes, CRITERIA).selectExpr(
        *probe_key, "tree AS criterion", "double(NULL) AS p1", "int(NULL) AS prediction"
    )
    changes = [db.spark.createDataFrame([], _CHANGE_SCHEMA)]
    for delivery in load_deliveries(db, exports):
        suffix = f"after_{delivery.number}".replace("-", "minus_")
        specs = [replace(spec, name=f"{spec.name}_{suffix}") for spec in CORE_TREES]
        predictor = Predictor(
            _fit_and_store(db, CORE_MATRIX, CORE_TABLES, specs), CORE_FEATURES
        )
        criteria = ", ".join(f"'{spec.name}', '{spec.criterion}'" for spec in specs)
        scores = materialize(
            predictor.predict(
                replicate_per_tree(distinct_probes, get_tree_names(specs))
            ).selectExpr(
                f"{delivery.number} AS delivery_no",
                f"map({criteria})[tree] AS criterion",
                "*",
            )
        )
        db.replace_table(CURRENT_SCORES, scores)
        changes.append(
            _find_prediction_changes(previous_scores, scores, [*probe_key, "criterion"])
        )
        previous_scores = scores
    return db.replace_table(
        PREDICTION_CHANGES, union_by_name(changes).select(changes[0].columns)
    )


def store_trees(db: Database, nodes: DataFrame, tree_names: Iterable[str]) -> DataFrame:
    """Write each tree's nodes, with class names, to a table named after it, and read them back."""
    report = nodes.selectExpr("*", class_name_sql("prediction"))

    def write_tree(name: str) -> DataFrame:
        return db.replace_table(name, report.filter(f"tree = '{name}'"))

    return union_by_name(run_concurrently(db.spark, write_tree, tree_names).values())


def get_tree_names(specs: Sequence[TreeSpec]) -> list[str]:
    """Return the table name for each tree spec."""
    return [spec.name for spec in specs]


def _fit_and_store(
    db: Database, view: str, tables: Iterable[str], specs: Sequence[TreeSpec]
) -> DataFrame:
    examples = with_label(define_matrix_view(db, view, tables))
    with scratch_scope(db.spark):
        return store_trees(db, fit_trees(examples, specs), get_tree_names(specs))


def _find_prediction_changes(
    previous_scores: DataFrame, scores: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    old_predictions = previous_scores.selectExpr(
        *join_keys, "p1 AS old_p1", "prediction AS old_prediction"
    )
    return (
        scores.filter("prediction IS NOT NULL")
        .join(old_predictions, list(join_keys), "left")
        .filter("NOT prediction <=> old_prediction")
        .selectExpr("*", "explode(sequence(1, copies)) AS copy_no")
    )


def _build_standard_probes(spark: SparkSession) -> DataFrame:
    rows = ", ".join(
        str((probe_id, *counts)) for probe_id, counts in STANDARD_PROBES.items()
    )
    columns = ["probe_id", *CORE_FEATURES]
    probes = spark.sql(f"VALUES {rows}").toDF(*columns)
    return probes.selectExpr(*(f"bigint({column}) AS {column}" for column in columns))
