"""Load raw exports and CSV files into the stored forum tables.

Loads only insert rows with new keys, and each table is committed atomically. An interrupted load
can be resumed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadmill.operators.audit import reconcile_record_counts, get_skipped_records
from threadmill.operators.integrity import (
    Tables,
    select_rows_to_load,
    select_checked_rows_to_load,
    check_foreign_keys,
)
from threadmill.operators.joins import union_by_name
from threadmill.runtime import run_concurrently, materialize, scratch_scope
from threadmill.schema import ARRIVAL_ORDER, FORUM_TABLES, group_by_dependency_tier
from threadmill.sources import csv_blobs
from threadmill.sources.database import Database
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.layouts import REJECTED_FILES

QUARANTINE = "quarantine"

_DELIVERY_COUNTS_SCHEMA = (
    "delivery_no int, table_name string, "
    "n_read bigint, n_orphans bigint, n_repeats bigint, n_loaded bigint"
)

logger = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """A delivery's raw records and commit labels, keyed by table name."""

    number: int
    records: Tables
    labels: Mapping[str, str]


class LoadAudit(NamedTuple):
    """A load's input records, foreign key check results and inserted rows, keyed by table name."""

    records: Tables
    screened: Tables
    added: Tables


def load_in_tiers(
    db: Database, exports: Tables, labels: Mapping[str, str] | None = None
) -> Iterator[Tables]:
    """Load tables in dependency order, concurrently within a tier, yielding each tier's inserts."""

    def append_new_rows(name: str) -> DataFrame:
        spec = FORUM_TABLES[name]
        table = db.table(name)
        label = (labels or {}).get(name)
        if (committed_rows := table.written_as(label)) is not None:
            return committed_rows.limit(0)
        new_rows = select_rows_to_load(
            exports[name], spec, db.forum(spec.parents), _read_if_committed(table)
        )
        return table.append(new_rows, label)

    for tier in group_by_dependency_tier(exports):
        yield run_concurrently(db.spark, append_new_rows, tier)


def load(
    db: Database, exports: Tables, labels: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Append exports to their tables, skipping orphans and existing keys, and return the new rows.

    Labels act as idempotency keys: a table that has already committed its label is left unchanged
    and returns no rows.
    """
    tier_results = load_in_tiers(db, exports, labels)
    return {name: df for tier in tier_results for name, df in tier.items()}


def load_with_audit(
    db: Database, exports: Tables, labels: Mapping[str, str] | None = None
) -> LoadAudit:
    """Like `load`, but retain the foreign key check results for reconciliation and quarantine."""
    checked, inserted = {}, {}

    def append_new_rows(name: str) -> DataFrame:
        spec = FORUM_TABLES[name]
        table = db.table(name)
        label = (labels or {}).get(name)
        checked[name] = check_foreign_keys(exports[name], spec, db.forum(spec.parents))
        if (committed_rows := table.written_as(label)) is not None:
            return committed_rows.limit(0)
        new_rows = select_checked_rows_to_load(
            exports[name], checked[name], spec, _read_if_committed(table)
        )
        return table.append(new_rows, label)

    for tier in group_by_dependency_tier(exports):
        inserted |= run_concurrently(db.spark, append_new_rows, tier)
    return LoadAudit(exports, checked, inserted)


def load_and_account(
    db: Database, exports: Tables, keep_skipped: bool = False
) -> DataFrame:
    """Load exports and return reconciled record counts for each table.

    If `keep_skipped` is set, overwrite the `quarantine` table with the skipped records.
    """
    audit = load_with_audit(db, exports)
    if keep_skipped:
        _write_quarantine(db, [audit])
    return reconcile_record_counts(audit.screened, audit.added)


def iter_deliveries(exports: Tables) -> Iterator[Delivery]:
    """Yield the deliveries in the raw exports in ascending order.

    Each label combines the delivery number with a fingerprint of the table's records. This detects
    replays, while different records that reuse a delivery number are treated as a new delivery.
    """
    hashes = union_by_name(
        df.selectExpr(
            "delivery_no",
            f"'{name}' AS name",
            f"xxhash64({', '.join([*ARRIVAL_ORDER, *FORUM_TABLES[name].id_columns])}) AS record",
        )
        for name, df in exports.items()
    )
    label_expr = "concat_ws('-', 'delivery', delivery_no, count(*), hex(bit_xor(record))) AS label"
    deliveries = (
        hashes.groupBy("delivery_no", "name")
        .agg(expr(label_expr))
        .groupBy("delivery_no")
        .agg(expr("map_from_entries(collect_list(struct(name, label)))"))
    )
    for delivery_no, labels in deliveries.sort("delivery_no").collect():
        if delivery_no is None:
            raise ValueError(
                f"Records of {min(labels)} have no delivery_no; use a plain load"
            )
        records = {
            name: exports[name].filter(f"delivery_no = {delivery_no}")
            for name in labels
        }
        yield Delivery(delivery_no, records, labels)


def load_deliveries(db: Database, exports: Tables) -> Iterator[Delivery]:
    """Load exports one delivery at a time in ascending order, yielding each once it is committed.

    A delivery is applied to each table only once, so replaying it does not retry its orphans. Call
    `load` on the same exports to backfill records whose parents have since arrived.
    """
    for delivery in iter_deliveries(exports):
        load(db, delivery.records, delivery.labels)
        yield delivery


def load_deliveries_and_account(
    db: Database, exports: Tables, keep_skipped: bool = False
) -> DataFrame:
    """Like `load_and_account`, but one delivery at a time. Replayed deliveries insert no rows."""
    audits = {
        delivery_no: load_with_audit(db, records, labels)
        for delivery_no, records, labels in iter_deliveries(exports)
    }
    if not audits:
        return db.spark.createDataFrame([], _DELIVERY_COUNTS_SCHEMA)
    if keep_skipped:
        _write_quarantine(db, list(audits.values()))
    return union_by_name(
        reconcile_record_counts(audit.screened, audit.added).selectExpr(
            f"{delivery_no} AS delivery_no", "*"
        )
        for delivery_no, audit in audits.items()
    )


def report_rejected_files(db: Database, checked_files: DataFrame) -> None:
    """Append each rejected file and its first error to `refused_files`, unless already recorded."""
    report = db.table(REJECTED_FILES)
    rejected_files = checked_files.filter("NOT accepted").drop("records")
    if n_new := report.append(
        rejected_files.join(report.read(), "file_no", "left_anti")
    ).count():
        logger.warning(
            "Refused %d malformed files; they are listed in %s", n_new, report.name
        )


def ingest_files(db: Database, files: DataFrame) -> dict[str, DataFrame]:
    """Parse, validate, clean and load raw CSV files, and return the inserted rows.

    A file with a malformed integer is reported and skipped entirely. The remaining records are
    loaded in order of file number, then record number.
    """
    with scratch_scope(db.spark):
        checked_files = csv_blobs.validate_files(csv_blobs.split_forum_files(files))
        checked_files = materialize(checked_files, partition_by="feed")
        report_rejected_files(db, checked_files)
        return load(
            db,
            {
                n: csv_blobs.get_accepted_records(checked_files, spec)
                for n, spec in FORUM_TABLES.items()
            },
        )


def describe_tables(db: Database) -> DataFrame:
    """Return the catalog schema and row count of each forum table, one row per column."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        dtypes = [
            (column, dtype)
            for column, dtype in df.dtypes
            if column in FORUM_TABLES[name].columns
        ]
        columns = ", ".join(
            f"('{c}', {i}, '{dtype}')" for i, (c, dtype) in enumerate(dtypes, 1)
        )
        return df.selectExpr("count(*) AS n_rows").selectExpr(
            f"'{name}' AS table_name",
            f"inline(array({columns})) AS (column_name, column_no, column_type)",
            "n_rows",
        )

    return union_by_name(describe_table(name, df) for name, df in db.forum().items())


def _read_if_committed(table: KeyedTable) -> DataFrame | None:
    return table.read() if table.version.number else None


def _write_quarantine(db: Database, audits: list[LoadAudit]) -> None:
    skipped = (
        get_skipped_records(records, checked, db.forum())
        for records, checked, _ in audits
    )
    db.replace_table(QUARANTINE, union_by_name(skipped))
