"""Expose the activity matrix as a view or as an incrementally maintained table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from threadmill.operators.activity import (
    ALL_FEATURES,
    STUDY_REPUTATION_THRESHOLD,
    compute_activity_deltas,
    build_matrix_query,
)
from threadmill.operators.integrity import Tables, join_existing_rows
from threadmill.operators.joins import union_by_name
from threadmill.plans.deletion import apply_delete_requests
from threadmill.plans.loading import load_deliveries
from threadmill.runtime import materialize
from threadmill.schema import FORUM_TABLES
from threadmill.sources.database import Database
from threadmill.sources.layouts import ACTIVITY_TOTALS

STORED_MATRIX = "stored_activity_matrix"

_MEASURE_COLUMNS = ("reputation", *ALL_FEATURES)
_STUDY_USER_FILTER = f"reputation > {STUDY_REPUTATION_THRESHOLD}"


def define_matrix_view(
    db: Database, name: str, tables: Iterable[str] = FORUM_TABLES
) -> DataFrame:
    """Create or replace a view that recomputes the activity matrix from `tables` on every read."""
    return db.define_view(
        name, build_matrix_query({t: db.table(t).name for t in tables})
    )


def refresh_stored_matrix(db: Database) -> DataFrame:
    """Incrementally refresh `stored_activity_matrix` after loads, merges or deletes.

    Only forum rows changed since the last refresh are aggregated, and only affected users are
    upserted. Totals are kept for every user id because votes can arrive before their user record.
    Each refresh is labelled with the table versions it processed to prevent double counting.

    Returns the matrix rows written by the latest refresh, with their `change_kind`.
    """
    totals = db.table(ACTIVITY_TOTALS)
    tables = {name: db.table(name) for name in FORUM_TABLES}
    label = "-".join(str(table.version.number) for table in tables.values())
    last_label = totals.version.label
    last_versions = (
        dict(zip(tables, map(int, last_label.split("-")))) if last_label else {}
    )

    if last_versions and all(
        table.last_snapshot <= last_versions[name] for name, table in tables.items()
    ):
        deltas = compute_activity_deltas(
            {name: t.changes(last_versions[name]) for name, t in tables.items()}
        )
        upserts = _apply_deltas(deltas, totals.read())
    else:
        upserts = _recompute_totals(db.forum(), totals.read())
    changes = totals.merge(upserts, label)

    db.define_view(
        STORED_MATRIX, f"SELECT * FROM {totals.name} WHERE {_STUDY_USER_FILTER}"
    )
    return _build_change_log(changes.filter(_STUDY_USER_FILTER))


def load_deliveries_into_matrix(db: Database, exports: Tables) -> DataFrame:
    """Load exports by delivery, refresh the stored matrix after each, and return the changes."""

    def refresh_for_delivery(delivery_no: int | None) -> DataFrame:
        delivery_col = lit(delivery_no).cast("int").alias("delivery_no")
        return refresh_stored_matrix(db).select(delivery_col, "*")

    changes = [
        refresh_for_delivery(delivery.number)
        for delivery in load_deliveries(db, exports)
    ]
    return union_by_name(changes or [refresh_for_delivery(None)])


def compact_and_verify(db: Database) -> None:
    """Compact all tables and raise an error if the stored matrix differs from a full recompute.

    Data written earlier in this run is purged so that no file retains deleted rows.
    """
    refresh_stored_matrix(db)
    db.compact(purge=True)
    if n_mismatched := refresh_stored_matrix(db).count():
        raise RuntimeError(
            f"The stored matrix was wrong for {n_mismatched} users; it is now corrected"
        )


def maintain_matrix(db: Database, exports: Tables, requests: DataFrame) -> DataFrame:
    """For each delivery, load its records, apply all delete requests and compact the tables.

    Returns a full snapshot of the stored matrix for each `delivery_no` and `phase`. Deleted rows no
    longer satisfy foreign keys, and later deliveries may reuse their keys.
    """

    def snapshot_matrix(delivery_no: int | None, phase: str) -> DataFrame:
        refresh_stored_matrix(db)
        delivery_col = lit(delivery_no).cast("int").alias("delivery_no")
        return materialize(
            db.read(STORED_MATRIX).select(delivery_col, lit(phase).alias("phase"), "*")
        )

    snapshots = []
    for delivery in load_deliveries(db, exports):
        snapshots.append(snapshot_matrix(delivery.number, "load"))
        apply_delete_requests(db, requests)
        snapshots.append(snapshot_matrix(delivery.number, "delete"))
        compact_and_verify(db)
        snapshots.append(snapshot_matrix(delivery.number, "compact"))
    return union_by_name(snapshots or [snapshot_matrix(None, "load")])


def _recompute_totals(tables: Tables, totals: DataFrame) -> DataFrame:
    """Recompute all totals and return those that differ from the stored values.

    Used on the first refresh or when compaction has discarded the change history. The join reuses
    the aggregation's partitioning, and the stored totals are shuffled once.
    """
    recomputed = compute_activity_deltas(
        {name: t.selectExpr("*", "1 AS sign") for name, t in tables.items()}
    )
    joined = recomputed.join(
        totals.selectExpr("user_id", "struct(*) AS old"), "user_id", "full"
    )
    has_changed = " OR ".join(
        f"coalesce({c}, 0) <> coalesce(old.{c}, 0)" for c in _MEASURE_COLUMNS
    )
    measures = ", ".join(
        f"coalesce({column}, 0) AS {column}" for column in _MEASURE_COLUMNS
    )
    return joined.filter(has_changed).selectExpr(
        "old", f"struct(user_id, {measures}) AS new"
    )


def _apply_deltas(deltas: DataFrame, totals: DataFrame) -> DataFrame:
    nonzero_deltas = deltas.filter(
        " OR ".join(f"{column} <> 0" for column in _MEASURE_COLUMNS)
    )
    sums = ", ".join(
        f"coalesce(old.{column}, 0) + {column} AS {column}"
        for column in _MEASURE_COLUMNS
    )
    return join_existing_rows(
        nonzero_deltas, totals, nonzero_deltas.select("user_id")
    ).selectExpr("old", f"struct(user_id, {sums}) AS new")


def _build_change_log(changes: DataFrame) -> DataFrame:
    measures = f"struct(reputation, {', '.join(ALL_FEATURES)})"
    change_kind = (
        "CASE sum(sign) WHEN 1 THEN 'insert' WHEN 0 THEN 'update' ELSE 'delete' END"
    )
    return (
        changes.groupBy("user_id")
        .agg(
            expr(f"{change_kind} AS change_kind"),
            expr(f"max_by({measures}, sign) AS latest"),
        )
        .select("user_id", "change_kind", "latest.*")
    )
