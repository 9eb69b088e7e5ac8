"""Persist intermediate report outputs and list them later."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.baskets import compute_matrix_column_totals
from threadmill.operators.joins import union_by_name
from threadmill.plans.tag_rules import TAG_MATRIX, TAG_MATRIX_CSV
from threadmill.queries import tags, trees
from threadmill.runtime import run_concurrently, scratch_scope
from threadmill.sources.csv_folders import read_exported_csv
from threadmill.sources.database import Database

_REPORTS = (tags.export_tag_matrix, trees.tree_binned, trees.tree_tuned_holdout)
_SETTING_COLUMNS = {
    "criterion": "criterion",
    "max_depth": "depth_limit",
    "min_split": "min_split",
}


def keep_report_products(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Save and list the exported tag matrix, the binned and tuned trees and their hyperparameters.

    Outputs are written to the given database, or to a new one in the session's warehouse, and
    persist after the run. Rerunning overwrites them and leaves all other files there untouched.
    """
    if db is None:
        db_name = f"report_products_{uuid.uuid4().hex}"
        db = Database(
            spark, db_name, f"{spark.conf.get('spark.sql.warehouse.dir')}/{db_name}"
        )
    with scratch_scope(spark):
        run_concurrently(spark, lambda report: report(spark, data_dir, db), _REPORTS)
    return list_saved_outputs(spark, db.location)


def list_saved_outputs(spark: SparkSession, location: str) -> DataFrame:
    """List the outputs that `keep_report_products` saved at `location` without recomputing them.

    Returns one row per matrix tag, per tree node and per selected hyperparameter.
    """
    column_totals = compute_matrix_column_totals(
        read_exported_csv(spark, f"{location}/{TAG_MATRIX_CSV}")
    ).selectExpr(f"'{TAG_MATRIX}' AS product", "tag_name AS item", "n_rows", "n_true")
    tree_nodes = [
        spark.read.parquet(f"{location}/{tree_name}").selectExpr(
            "tree AS product",
            "node_id AS item",
            "feature",
            "threshold",
            "n_rows",
            "n_class1 AS n_true",
        )
        for tree_name in (trees.BINNED_TREE, trees.TUNED_TREE)
    ]
    stack_args = ", ".join(
        f"'{item}', string({column})" for item, column in _SETTING_COLUMNS.items()
    )
    hyperparameters = (
        spark.read.parquet(f"{location}/{trees.TUNED_SETTINGS}")
        .filter("chosen")
        .selectExpr(
            "'settings' AS product", f"stack(3, {stack_args}) AS (item, setting_value)"
        )
    )
    return union_by_name([*tree_nodes, column_totals, hyperparameters])
