"""Reports on per-user activity and the effects of cascading deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from threadmill.operators import activity, cascade
from threadmill.operators.joins import materialize_together
from threadmill.plans.deletion import apply_delete_requests
from threadmill.plans.loading import load
from threadmill.plans.matrix import (
    define_matrix_view,
    load_deliveries_into_matrix,
    maintain_matrix,
)
from threadmill.queries.inputs import read_forum_tables, load_scratch_database
from threadmill.schema import COMMENTS, FORUM_TABLES, HISTORY, POSTS, USERS, VOTES
from threadmill.sources.database import Database
from threadmill.sources.exports import read_export, read_exports


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's loaded posts, comments, badges, revisions and votes, one row per count."""
    return activity.count_activity(read_forum_tables(spark, data_dir))


def activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post, comment and badge counts for each user with a reputation above 110."""
    return activity.build_activity_matrix(
        read_forum_tables(spark, data_dir, activity.CORE_TABLES)
    )


def activity_matrix_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity matrix extended with revision and vote counts."""
    return activity.build_activity_matrix(read_forum_tables(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five count features and the reputation label used to train the trees."""
    return activity.with_label(activity_matrix_extended(spark, data_dir)).selectExpr(
        "user_id", *activity.ALL_FEATURES, "label", activity.class_name_sql("label")
    )


def redefine_matrix_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the matrix view on empty tables, extend it to five features, then load and query."""
    db = Database.scratch(spark)
    view = "activity_matrix"
    define_matrix_view(db, view, activity.CORE_TABLES)
    define_matrix_view(db, view, FORUM_TABLES)
    load(db, read_exports(spark, data_dir))
    return db.read(view)


def activity_matrix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored matrix after each delivery and return the upserted rows."""
    return load_deliveries_into_matrix(
        Database.scratch(spark), read_exports(spark, data_dir)
    )


def cascade_delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the requested users from the loaded forum and list every deleted row."""
    requests = read_export(spark, data_dir, "delete_requests").drop("post_id")
    deletion_log = apply_delete_requests(
        load_scratch_database(spark, data_dir), requests
    )
    return deletion_log.select("table_name", "row_id")


def cascade_delete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested posts and count the comments, revisions and votes deleted with each."""
    requests = read_export(spark, data_dir, "delete_requests").drop("user_id")
    db = load_scratch_database(spark, data_dir, USERS, POSTS, COMMENTS, HISTORY, VOTES)
    child_tables = {"n_comments": COMMENTS, "n_histories": HISTORY, "n_votes": VOTES}
    return (
        apply_delete_requests(db, requests)
        .groupBy("post_id", col("post_owner_id").alias("owner_user_id"))
        .agg(
            *(
                expr(f"count_if(table_name = '{t.name}') AS {alias}")
                for alias, t in child_tables.items()
            )
        )
    )


def activity_matrix_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the matrix after all cascading deletes, including each user's deleted activity."""
    tables = read_forum_tables(spark, data_dir)
    projected = materialize_together(
        {name: tables[name][FORUM_TABLES[name].counted_columns] for name in tables}
    )
    targets = cascade.get_delete_targets(
        read_export(spark, data_dir, "delete_requests")
    )
    return activity.build_matrix_after_deletes(
        cascade.flag_rows_to_delete(projected, targets)
    )


def matrix_after_compaction(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Return stored matrix snapshots after each delivery's load, delete and compaction phases."""
    requests = read_export(spark, data_dir, "delete_requests")
    return maintain_matrix(
        db or Database.scratch(spark), read_exports(spark, data_dir), requests
    )
