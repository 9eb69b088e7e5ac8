"""Cascade delete requests through foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.activity import with_post_owner
from threadmill.operators.integrity import Tables
from threadmill.operators.joins import (
    lookup_join,
    lookup_joins,
    materialize_if_large,
    prune_by_key_ranges,
    union_by_name,
)
from threadmill.schema import (
    FORUM_TABLES,
    POSTS,
    USERS,
    TableSpec,
    get_parent_tables,
    group_by_dependency_tier,
)

# Id columns through which a delete can cascade to a row, mapped to the tables they reference.
LINEAGE = {"user_id": USERS.name, "post_id": POSTS.name, "post_owner_id": USERS.name}


def get_delete_targets(requests_df: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct users and posts to delete, each with its earliest `requested_at`.

    A table is omitted if the requests lack its key column (`user_id` or `post_id`).
    """
    return {
        spec.name: requests_df.filter(f"{spec.key} IS NOT NULL")
        .groupBy(spec.key)
        .agg(F.min("requested_at").alias("requested_at"))
        for spec in (USERS, POSTS)
        if spec.key in requests_df.columns
    }


def find_rows_to_delete(tables: Tables, targets: Tables) -> dict[str, DataFrame]:
    """Return the `counted_columns` of targeted rows and all their dependents, without duplicates.

    Tables that the deletes cannot cascade to are omitted.
    """
    deletes: dict[str, DataFrame] = {}
    for name in (name for tier in group_by_dependency_tier(tables) for name in tier):
        spec = FORUM_TABLES[name]
        delete_keys = {
            column: deletes[parent].select(FORUM_TABLES[parent].key)
            for parent, column in spec.parents.items()
            if parent in deletes
        }
        if name in targets:
            delete_keys[spec.key] = targets[name].select(spec.key)
        if not delete_keys:
            continue
        df = tables[name].select(spec.counted_columns)
        matched_df = union_by_name(
            _filter_by_keys(df, column, keys_df, spec.key)
            for column, keys_df in delete_keys.items()
        )
        matched_df = matched_df.distinct() if len(delete_keys) > 1 else matched_df
        # Parent deletes are usually small. Once their size is known, child joins can avoid a shuffle.
        deletes[name] = (
            materialize_if_large(matched_df)
            if name in get_parent_tables(tables)
            else matched_df
        )
    return deletes


def flag_rows_to_delete(tables: Tables, targets: Tables) -> dict[str, DataFrame]:
    """Add a `doomed` flag to every table, true for targeted rows and their dependents."""
    flagged_tables: dict[str, DataFrame] = {}
    deleted_parent_keys: dict[str, DataFrame] = {}
    for name in (name for tier in group_by_dependency_tier(tables) for name in tier):
        spec = FORUM_TABLES[name]
        delete_keys = {
            column: deleted_parent_keys[parent]
            for parent, column in spec.parents.items()
        }
        if name in targets:
            delete_keys[spec.key] = targets[name].select(spec.key)
        lookups = {
            (c,): keys_df.toDF(c).selectExpr(c, f"true AS by_{c}")
            for c, keys_df in delete_keys.items()
        }
        flag_expr = f"coalesce({''.join(f'by_{column}, ' for column in delete_keys)}false) AS doomed"
        joined_df = lookup_joins(tables[name], lookups, "left", [spec.key])
        flagged_tables[name] = joined_df.selectExpr(*tables[name].columns, flag_expr)
        if name in get_parent_tables(tables):
            deleted_parent_keys[name] = materialize_if_large(
                flagged_tables[name].filter("doomed").select(spec.key)
            )
    return flagged_tables


def trace_lineage(deletes: Tables, posts_df: DataFrame) -> DataFrame:
    """Return `table_name, row_id` for each row to delete, with its user, post and post owner ids."""

    def select_lineage_ids(spec: TableSpec) -> DataFrame:
        key_columns = spec.parents | {spec.name: spec.key}
        return deletes[spec.name].selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_id",
            f"bigint({key_columns.get(USERS.name, 'NULL')}) AS user_id",
            f"bigint({key_columns.get(POSTS.name, 'NULL')}) AS post_id",
        )

    df = with_post_owner(
        union_by_name(select_lineage_ids(FORUM_TABLES[name]) for name in deletes),
        posts_df,
        "row_id",
    )
    return df.withColumnRenamed("owner_user_id", "post_owner_id")


def match_lineage_to_targets(lineage_df: DataFrame, targets: Tables) -> DataFrame:
    """Return the lineage rows that match a delete target, once per matching lineage column."""
    return union_by_name(
        _filter_by_keys(
            lineage_df, column, targets[table].drop("requested_at"), "row_id"
        )
        for column, table in LINEAGE.items()
        if table in targets
    )


def with_first_requested_at(lineage_df: DataFrame, targets: Tables) -> DataFrame:
    """Add `first_requested_at`: the earliest known time of the targets that reach a traced row."""
    lookups = {
        (column,): targets[table].toDF(column, f"{column}_requested_at")
        for column, table in LINEAGE.items()
        if table in targets
    }
    timestamps_sql = ", ".join(f"{column}_requested_at" for (column,) in lookups)
    return lookup_joins(lineage_df, lookups, "left", ["row_id"]).selectExpr(
        *lineage_df.columns, f"array_min(array({timestamps_sql})) AS first_requested_at"
    )


def _filter_by_keys(
    df: DataFrame, join_key: str, keys_df: DataFrame, row_key: str
) -> DataFrame:
    keys_df = keys_df.toDF(join_key)
    return lookup_join(
        prune_by_key_ranges(df, keys_df), keys_df, join_key, "left_semi", [row_key]
    )
