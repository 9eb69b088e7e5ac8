"""Cascade deletes of users and posts through the stored forum tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadmill.operators import cascade
from threadmill.operators.integrity import Tables, join_existing_rows
from threadmill.operators.joins import materialize_together, union_by_name
from threadmill.runtime import run_concurrently, materialize, scratch_scope
from threadmill.schema import POSTS, group_by_dependency_tier
from threadmill.sources.database import Database
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.layouts import REMOVED_ROWS


def apply_delete_requests(db: Database, requests: DataFrame) -> DataFrame:
    """Apply delete requests (`user_id, post_id, requested_at`) and return the full deletion log.

    Rows are logged before deletion, and child rows are deleted before their parents. Readers never
    see orphans, and an interrupted run can be resumed by resubmitting the same requests. Requests
    with a null timestamp are still applied and logged.
    """
    tables, log = db.forum(), db.table(REMOVED_ROWS)
    targets = cascade.get_delete_targets(requests)
    with scratch_scope(db.spark):
        rows_to_delete = materialize_together(
            cascade.find_rows_to_delete(tables, targets)
        )
        lineage = cascade.trace_lineage(rows_to_delete, tables[POSTS.name])
        log_entries = [cascade.with_first_requested_at(lineage, targets)]
        if log.version.number:
            log_entries.append(_find_entries_to_backdate(log.read(), targets))
        log.merge(_get_log_upserts(materialize(union_by_name(log_entries)), log))
        for tier in reversed(group_by_dependency_tier(rows_to_delete)):
            run_concurrently(
                db.spark, lambda name: db.table(name).delete(rows_to_delete[name]), tier
            )
    return log.read()


def _find_entries_to_backdate(log: DataFrame, targets: Tables) -> DataFrame:
    """Return log entries that need an earlier timestamp. Replayed requests have no effect."""
    existing = log.withColumnRenamed("first_requested_at", "logged_at")
    matched = cascade.with_first_requested_at(
        cascade.match_lineage_to_targets(existing, targets), targets
    )
    return matched.filter(
        "NOT least(first_requested_at, logged_at) <=> logged_at"
    ).drop("logged_at")


def _get_log_upserts(candidates: DataFrame, log: KeyedTable) -> DataFrame:
    """Return log entries to upsert. A late request can predate the one that deleted a row."""
    earliest_entry = (
        "min_by(struct(*), (first_requested_at IS NULL, first_requested_at)) AS new"
    )
    entries = candidates.groupBy(log.key).agg(expr(earliest_entry))
    joined = join_existing_rows(entries, log.read(), candidates.select(log.key))
    is_unchanged = "least(new.first_requested_at, old.first_requested_at) <=> old.first_requested_at"
    return joined.filter(f"old IS NULL OR NOT {is_unchanged}")
