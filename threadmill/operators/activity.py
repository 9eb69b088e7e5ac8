"""Per-user activity features and reputation labels for training decision trees."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from threadmill.operators.integrity import Tables
from threadmill.operators.joins import lookup_join, union_by_name
from threadmill.schema import USERS

# The study includes only users above the first threshold; those above the second are labeled 1.
STUDY_REPUTATION_THRESHOLD = 110
HIGH_REPUTATION_THRESHOLD = 180


class ActivitySpec(NamedTuple):
    """The user column to group an activity table by, and the name of the resulting count feature."""

    user_column: str
    feature: str


ACTIVITIES = {
    "posts": ActivitySpec("owner_user_id", "num_posts"),
    "post_comments": ActivitySpec("user_id", "num_comments"),
    "badges": ActivitySpec("user_id", "num_badges"),
    "post_history": ActivitySpec("user_id", "num_histories"),
    "votes": ActivitySpec("user_id", "num_votes"),
}
CORE_TABLES = (USERS.name, "posts", "post_comments", "badges")
EXTRA_TABLES = ("post_history", "votes")


def get_feature_names(tables: Iterable[str]) -> tuple[str, ...]:
    """Return the feature names for the given tables, in activity matrix column order."""
    table_names = set(tables)
    return tuple(
        activity.feature for name, activity in ACTIVITIES.items() if name in table_names
    )


CORE_FEATURES = get_feature_names(CORE_TABLES)
ALL_FEATURES = get_feature_names(ACTIVITIES)


def count_activity(tables: Tables) -> DataFrame:
    """Count rows per table and user as `activity, user_id, n_rows`. Anonymous votes form one group."""
    return (
        _union_activity_events(tables)
        .groupBy("activity", "user_id")
        .agg(count("*").alias("n_rows"))
    )


def build_totals_query(
    relations: Mapping[str, str],
    weight: str = "1",
    above: int = STUDY_REPUTATION_THRESHOLD,
) -> str:
    """Build SQL for activity totals per user id. `relations` maps table names to SQL relations.

    Each row contributes `weight`. Reputation is null unless the user exists and exceeds the
    threshold. All tables are unioned into one aggregation, so hot user ids are partially
    aggregated before the only shuffle.
    """
    features = get_feature_names(relations)
    event_queries = [
        f"SELECT user_id, 0 AS kind, {weight} * bigint(reputation) AS amount "
        f"FROM {relations[USERS.name]} WHERE reputation > {above}"
    ] + [
        f"SELECT {activity.user_column}, {features.index(activity.feature) + 1}, {weight} "
        f"FROM {relations[name]}"
        for name, activity in ACTIVITIES.items()
        if name in relations
    ]
    agg_exprs = ["int(sum(if(kind = 0, amount, NULL))) AS reputation"] + [
        f"sum(if(kind = {kind}, amount, 0)) AS {feature}"
        for kind, feature in enumerate(features, start=1)
    ]
    return (
        f"SELECT user_id, {', '.join(agg_exprs)} FROM ({' UNION ALL '.join(event_queries)}) "
        "WHERE user_id IS NOT NULL GROUP BY user_id"
    )


def build_matrix_query(
    relations: Mapping[str, str], above: int = STUDY_REPUTATION_THRESHOLD
) -> str:
    """Build SQL for the activity matrix, as used by views."""
    return f"SELECT * FROM ({build_totals_query(relations, above=above)}) WHERE reputation IS NOT NULL"


def build_activity_matrix(
    tables: Tables, above: int = STUDY_REPUTATION_THRESHOLD
) -> DataFrame:
    """Return one row per user above the reputation threshold, with a count per activity table."""
    query = build_matrix_query(_placeholders(tables), above)
    return tables[USERS.name].sparkSession.sql(query, **tables)


def compute_activity_deltas(changes: Tables) -> DataFrame:
    """Compute per-user reputation and activity count deltas from signed row changes."""
    query = build_totals_query(_placeholders(changes), weight="sign")
    return (
        changes[USERS.name].sparkSession.sql(query, **changes).fillna({"reputation": 0})
    )


def build_matrix_after_deletes(flagged_tables: Tables) -> DataFrame:
    """Build the activity matrix excluding rows flagged `doomed`, counted per user in `n_lost`."""
    study_users_df = flagged_tables[USERS.name].filter(
        f"NOT doomed AND reputation > {STUDY_REPUTATION_THRESHOLD}"
    )
    count_exprs = [
        expr(f"count_if(activity = '{name}' AND NOT doomed) AS {activity.feature}")
        for name, activity in ACTIVITIES.items()
        if name in flagged_tables
    ]
    return (
        union_by_name(
            [
                study_users_df.select("user_id", "reputation"),
                _union_activity_events(flagged_tables, "doomed"),
            ]
        )
        .groupBy("user_id")
        .agg(
            F.max("reputation").alias("reputation"),
            *count_exprs,
            count_if("doomed").alias("n_lost"),
        )
        .filter("reputation IS NOT NULL")
    )


def with_post_owner(df: DataFrame, posts_df: DataFrame, row_key: str) -> DataFrame:
    """Add the `owner_user_id` of each row's post. `row_key` distinguishes rows of the same post."""
    return lookup_join(
        df, posts_df.select("post_id", "owner_user_id"), "post_id", "left", [row_key]
    )


def with_label(
    users_df: DataFrame, above: int = HIGH_REPUTATION_THRESHOLD
) -> DataFrame:
    """Add `label`: 1 if reputation is strictly above the threshold, otherwise 0."""
    return users_df.selectExpr("*", f"int(reputation > {above}) AS label")


def select_study_users(
    users_df: DataFrame, above: int = STUDY_REPUTATION_THRESHOLD
) -> DataFrame:
    """Return `user_id, label` for users above the reputation threshold."""
    return with_label(users_df.filter(f"reputation > {above}")).select(
        "user_id", "label"
    )


def class_name_sql(label_column: str, above: int = HIGH_REPUTATION_THRESHOLD) -> str:
    """Return a SQL expression that derives `class_name` from a 0/1 label or prediction."""
    return f"if({label_column} = 1, 'above {above}', 'at most {above}') AS class_name"


def _union_activity_events(tables: Tables, *extra_columns: str) -> DataFrame:
    return union_by_name(
        tables[name].selectExpr(
            f"'{name}' AS activity", f"{user_column} AS user_id", *extra_columns
        )
        for name, (user_column, _) in ACTIVITIES.items()
        if name in tables
    )


def _placeholders(tables: Iterable[str]) -> dict[str, str]:
    return {name: f"{{{name}}}" for name in tables}
