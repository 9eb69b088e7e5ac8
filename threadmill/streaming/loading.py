"""Streaming ingestion into forum tables, equivalent to a single batch load of the same records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.literals import string_array
from threadmill.operators.integrity import (
    Tables,
    select_rows_to_load,
    select_checked_rows_to_load,
    check_foreign_keys,
)
from threadmill.operators.joins import lookup_join, materialize_if_large, union_by_name
from threadmill.plans.loading import report_rejected_files
from threadmill.plans.matrix import refresh_stored_matrix
from threadmill.runtime import run_concurrently, materialize
from threadmill.schema import (
    ARRIVAL_ORDER,
    FORUM_TABLES,
    USERS,
    TableSpec,
    get_parent_tables,
    group_by_dependency_tier,
)
from threadmill.sources import csv_blobs
from threadmill.sources.database import Database
from threadmill.sources.layouts import get_pending_table_name
from threadmill.streaming.batches import start_micro_batch_stream

_SEEN_MARKER = "-seen-"


def start_load(
    db: Database, streams: Tables, keep_matrix: bool = False, every: str | None = None
) -> StreamingQuery:
    """Upsert streams of raw records, keyed by table name, into their target tables.

    Deduplication keeps the earliest record per key, even if it arrives late. A record with missing
    parents is deferred if all of them belong to streamed tables, and dropped otherwise. With
    `keep_matrix`, the stored activity matrix is refreshed before the first batch and after each one.
    """
    db.forum(streams)
    if keep_matrix:
        refresh_stored_matrix(db)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        for table_name in get_parent_tables(streams):
            db.table(table_name).refresh()
        # Spark passes the micro-batch as opaque rows, so every scan would otherwise read it in full.
        batch_df = materialize_if_large(batch_df, partition_by="table_name")

        def upsert_table(table_name: str) -> None:
            records_df = batch_df.filter(f"table_name = '{table_name}'").selectExpr(
                *streams[table_name].columns
            )
            if streamed_parents := sorted(
                streams.keys() & FORUM_TABLES[table_name].parents
            ):
                _upsert_or_defer(
                    db,
                    FORUM_TABLES[table_name],
                    records_df,
                    streamed_parents,
                    batch_label,
                )
            else:
                _upsert_earliest(db, FORUM_TABLES[table_name], records_df, batch_label)

        for tier in group_by_dependency_tier(streams):
            run_concurrently(db.spark, upsert_table, tier)
        if keep_matrix:
            refresh_stored_matrix(db)

    # Union the streams so that all tables advance together and each has a single writer.
    table_names = sorted(streams)
    combined_df = union_by_name(
        streams[name].selectExpr("*", f"'{name}' AS table_name") for name in table_names
    )
    return start_micro_batch_stream(
        db, "_".join(["load", *table_names]), combined_df, process_batch, every
    )


def start_user_file_ingest(
    db: Database, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw user CSV files into the user table and report malformed files."""
    db.table(USERS.name)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        checked_batch_df = materialize(batch_df)
        report_rejected_files(db, checked_batch_df)
        _upsert_earliest(
            db,
            USERS,
            csv_blobs.get_accepted_records(checked_batch_df, USERS),
            batch_label,
        )

    checked_files_df = csv_blobs.validate_files(
        csv_blobs.split_forum_files(files, [USERS.name])
    )
    return start_micro_batch_stream(
        db, "ingest_user_files", checked_files_df, process_batch, every
    )


def _upsert_earliest(
    db: Database, spec: TableSpec, records_df: DataFrame, batch_label: str
) -> None:
    """Insert records with new keys and replace stored rows when the incoming record is earlier."""
    table = db.table(spec.name)
    accepted_df = select_rows_to_load(
        records_df, spec, db.forum(spec.parents), table.read(), displace=True
    )
    table.merge(_to_change_pairs(accepted_df), batch_label)


def _upsert_or_defer(
    db: Database,
    spec: TableSpec,
    records_df: DataFrame,
    streamed_parents: Sequence[str],
    batch_label: str,
) -> None:
    """Upsert new and pending records whose parents exist; defer those missing only streamed parents.

    Records are removed from the pending table only after the target table is written, so a failure
    between the two writes loses no data. Each write to the pending table is labelled with the parent
    table versions, so the next batch checks only the parent rows added since.
    """
    table = db.table(spec.name)
    pending_table = db.table(get_pending_table_name(spec.name))
    last_batch_label, *version_strings = (pending_table.version.label or "").split(
        _SEEN_MARKER
    )
    if last_batch_label == batch_label:
        return
    last_seen_versions = dict(zip(spec.parents, map(int, version_strings)))
    pending_df = pending_table.read()
    retry_df = materialize(
        union_by_name(
            _get_child_records(
                pending_df,
                spec,
                parent,
                db.table(parent).changes(last_seen_versions.get(parent, 0)),
            )
            for parent in streamed_parents
        ).dropDuplicates(list(ARRIVAL_ORDER))
    )
    candidates_df = records_df.join(
        retry_df, list(ARRIVAL_ORDER), "left_anti"
    ).unionByName(retry_df)
    fk_checks_df = check_foreign_keys(candidates_df, spec, db.forum(spec.parents))
    accepted_df = select_checked_rows_to_load(
        candidates_df, fk_checks_df, spec, table.read(), displace=True
    )
    table.merge(_to_change_pairs(accepted_df), batch_label)

    missing_static_parents_expr = (
        f"array_except(missing_parents, {string_array(streamed_parents)})"
    )
    deferrable_df = fk_checks_df.filter(
        f"size(missing_parents) > 0 AND size({missing_static_parents_expr}) = 0"
    )
    still_pending_df = candidates_df.join(
        deferrable_df, list(ARRIVAL_ORDER), "left_semi"
    )
    pending_changes_df = union_by_name(
        [
            retry_df.selectExpr("struct(*) AS old"),
            still_pending_df.selectExpr("struct(*) new"),
        ]
    )
    current_versions = [str(db.table(parent).version.number) for parent in spec.parents]
    pending_table.merge(
        pending_changes_df, _SEEN_MARKER.join([batch_label, *current_versions])
    )


def _get_child_records(
    records_df: DataFrame, spec: TableSpec, parent: str, changes_df: DataFrame
) -> DataFrame:
    """Return the raw records whose foreign key references a parent row inserted in `changes_df`."""
    inserted_keys_df = changes_df.filter("sign = 1").selectExpr(
        f"{FORUM_TABLES[parent].key} AS parent_id"
    )
    keyed_df = records_df.selectExpr(
        "*", f"coalesce({spec.parents[parent]}, 0) AS parent_id"
    )
    return lookup_join(
        keyed_df, inserted_keys_df, "parent_id", "left_semi", ARRIVAL_ORDER
    ).drop("parent_id")


def _to_change_pairs(accepted_df: DataFrame) -> DataFrame:
    return accepted_df.selectExpr("old", "struct(* EXCEPT (old)) AS new")
