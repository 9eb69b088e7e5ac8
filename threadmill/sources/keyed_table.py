"""A keyed table backed by a partitioned Parquet change log and a view of its current rows.

Parquet tables do not support updates or deletes, and a failed append leaves partial output
behind. Each change is therefore written to its own folder and then added to the log table as a
partition. This makes commits atomic, and their cost scales with the size of the change rather
than the size of the table.

    <location>/000001-change-delivery-1/sign=1/     inserted rows
    <location>/000002-change/sign=-1/               deleted rows; an update has both signs
    <location>/000003-snapshot/sign=1/              all current rows, after `compact`
    <location>/000006-snapshot_on_3/sign=1/         all current rows not in snapshot 3

Every file is sorted by key, and a snapshot's files cover disjoint key ranges, so range scans skip
most unrelated data. A table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.literals import string
from threadmill.runtime import get_file_system, list_folder
from threadmill.schema import to_ddl

# Compaction always merges snapshots below this size with later versions to limit small files.
MIN_KEPT_BYTES = 32 << 20

_VERSION_FOLDER_PATTERN = re.compile(
    r"(\d+)-(change|snapshot)(?:_on_(\d+))?(?:-([\w-]+))?"
)


@dataclass(frozen=True)
class TableSchema:
    """A table's column types and primary key columns."""

    types: Mapping[str, str]
    key: Sequence[str]


@dataclass(frozen=True, order=True)
class Version:
    """A single write to a table. The label is an idempotency key for restarted jobs.

    A snapshot with a `base` is incremental: it contains only rows not covered by that snapshot.
    """

    number: int
    kind: str = "change"
    label: str | None = None
    base: int = 0

    @property
    def folder(self) -> str:
        kind = f"{self.kind}_on_{self.base}" if self.base else self.kind
        return "-".join(filter(None, [f"{self.number:06d}", kind, self.label]))


class KeyedTable:
    """A keyed table, created if new or recovered from `location` if missing from the catalog."""

    def __init__(
        self, spark: SparkSession, name: str, location: str, layout: TableSchema
    ):
        self.name = name
        self.key = list(layout.key)
        self._spark = spark
        self._location = location
        self._types = layout.types
        self._log = f"{name}_log"
        self._versions: list[Version] = []
        self._own_writes: list[Version] = []
        self._last_started = self._last_withdrawal = 0

        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._log} ({to_ddl(self._types)}, version int, sign int) "
            f"USING parquet PARTITIONED BY (version, sign) LOCATION {string(location)}"
        )
        self._publish(self._find_new())

    @property
    def version(self) -> Version:
        """The latest committed version, or version 0 for a new table."""
        return self._versions[-1] if self._versions else Version(0)

    @property
    def last_snapshot(self) -> int:
        """The version number of the latest snapshot, or 0. Earlier changes are no longer read."""
        return max(
            (v.number for v in self._versions if v.kind == "snapshot"), default=0
        )

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._spark.sql(self._current_rows())

    def refresh(self) -> None:
        """Load versions committed by other applications since the table was opened."""
        if versions := self._find_new():
            self._publish(versions)

    def changes(self, after: int, through: int | None = None) -> DataFrame:
        """Return the inserts (`sign` 1) and deletes (`sign` -1) in versions `(after, through]`."""
        through = self.version.number if through is None else through
        return self._spark.sql(
            f"SELECT * EXCEPT (version) FROM {self._log} "
            f"WHERE version > {after} AND version <= {through}"
        )

    def written_as(self, label: str | None) -> DataFrame | None:
        """Return the changes committed with this label, or None if there is no such write."""
        version_no = next(
            (v.number for v in self._versions if label and v.label == label), None
        )
        return None if version_no is None else self.changes(version_no - 1, version_no)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Insert rows, assuming that their keys are not already in the table.

        Every write returns its changes, read back from storage. Labeled writes are idempotent:
        reusing a label writes nothing and returns the changes of the original write.
        """
        return self._write(df.selectExpr(*self._types, "1 AS sign"), "change", label)

    def delete(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Delete rows by key. Non-key columns are optional and are recorded in the log."""
        return self._write(df.selectExpr("*", "-1 AS sign"), "change", label)

    def merge(self, updates_df: DataFrame, label: str | None = None) -> DataFrame:
        """Atomically delete the rows in the `old` struct column and insert those in `new`."""
        old_expr, new_expr = (self._as_row(updates_df, side) for side in ("old", "new"))
        signed_df = updates_df.selectExpr(
            f"inline(array((-1, {old_expr}), (1, {new_expr}))) AS (sign, entry)"
        )
        changes_df = signed_df.filter("entry IS NOT NULL").select("entry.*", "sign")
        return self._write(changes_df, "change", label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table's contents with `df`."""
        return self._write(df.selectExpr(*self._types, "1 AS sign"), "snapshot", label)

    def compact(self, purge: bool = False) -> list[str]:
        """Compact the log into a snapshot and return the paths of obsolete folders.

        Obsolete folders are retained for active readers; the storage owner is responsible for
        removing them. With `purge`, obsolete data written by this instance is deleted
        immediately, which invalidates previously returned DataFrames.

        Large earlier snapshots with no deleted rows are reused as a base instead of rewritten.
        """
        retained_snapshots = list(takewhile(self._is_compact, self._live_snapshots()))
        base = retained_snapshots[-1].number if retained_snapshots else 0
        snapshot_df = self._spark.sql(
            self._current_rows(after=base)
        ).repartitionByRange(*self.key)
        self._write(snapshot_df.selectExpr("*", "1 AS sign"), "snapshot", None, base)
        obsolete_versions = [
            v
            for v in self._started()
            if v < self.version and v not in retained_snapshots
        ]
        for version in obsolete_versions:
            if purge and version in self._own_writes:
                self._purge(version)
                self._own_writes.remove(version)
        return [self._path(version) for version in obsolete_versions]

    def detach(self) -> None:
        """Drop the table from the catalog. It is an external table, so its files are retained."""
        self._spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self._spark.sql(f"DROP TABLE IF EXISTS {self._log}")

    def _write(
        self, changes_df: DataFrame, kind: str, label: str | None, base: int = 0
    ) -> DataFrame:
        if (committed_df := self.written_as(label)) is not None:
            return committed_df
        version = Version(self._last_started + 1, kind, label or None, base)
        if not _VERSION_FOLDER_PATTERN.fullmatch(version.folder):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if any(other.number >= version.number for other in self._started()):
            raise RuntimeError(
                f"{self.name} was changed by another writer; refresh it first"
            )
        self._last_started = version.number
        (
            changes_df.selectExpr(*self._typed(changes_df.columns), "sign")
            .sortWithinPartitions("sign", *self.key)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._path(version), partitionBy="sign")
        )
        self._own_writes.append(version)
        self._publish([version])
        return self.changes(version.number - 1)

    def _live_snapshots(self) -> list[Version]:
        """Return the latest snapshot and its chain of base snapshots, oldest first."""
        snapshots, snapshot_no = [], self.last_snapshot
        for version in reversed(self._versions):
            if version.number == snapshot_no:
                snapshots.insert(0, version)
                snapshot_no = version.base
        if snapshot_no:
            raise FileNotFoundError(
                f"{self.name} builds on snapshot {snapshot_no}, which is missing"
            )
        return snapshots

    def _is_compact(self, snapshot: Version) -> bool:
        """Return whether a live snapshot is at least `MIN_KEPT_BYTES` and has no deleted rows."""
        fs, path = get_file_system(self._spark, self._path(snapshot))
        if fs.getContentSummary(path).getLength() < MIN_KEPT_BYTES:
            return False
        if self._last_withdrawal <= self.last_snapshot:
            return True
        deleted_df = self.changes(self.last_snapshot).filter("sign = -1")
        snapshot_df = self.changes(snapshot.number - 1, snapshot.number)
        return snapshot_df.join(deleted_df, self.key, "left_semi").isEmpty()

    def _purge(self, version: Version) -> None:
        """Delete an obsolete version's data, keeping its folder to preserve the label."""
        partition = f"PARTITION (version={version.number})"
        self._spark.sql(f"ALTER TABLE {self._log} DROP IF EXISTS {partition}")
        for sign in (1, -1):
            fs, path = get_file_system(
                self._spark, f"{self._path(version)}/sign={sign}"
            )
            fs.delete(path, True)

    def _find_new(self) -> list[Version]:
        """Return the committed versions in storage that are newer than the current version."""
        newer_versions = [
            version
            for version in self._started()
            if version.number > self.version.number
        ]
        self._last_started = max(
            [self._last_started, *(version.number for version in newer_versions)]
        )
        return [
            v
            for v in newer_versions
            if "_SUCCESS" in list_folder(self._spark, self._path(v))
        ]

    def _publish(self, versions: Sequence[Version]) -> None:
        """Register committed versions as log table partitions, then update the view."""
        partitions = []
        for version in versions:
            path = self._path(version)
            sign_folders = [
                name
                for name in list_folder(self._spark, path)
                if name.startswith("sign=")
            ]
            partitions += [
                f"PARTITION (version={version.number}, {sign}) LOCATION {string(f'{path}/{sign}')}"
                for sign in sign_folders
            ]
            if "sign=-1" in sign_folders:
                self._last_withdrawal = version.number
        if partitions:
            self._spark.sql(
                f"ALTER TABLE {self._log} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        self._versions += versions
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {self._current_rows()}")

    def _current_rows(self, after: int = 0) -> str:
        """Build SQL for the current rows, excluding any covered by the live snapshot `after`."""
        version_filter = (
            f"version BETWEEN {self.last_snapshot} AND {self.version.number}"
        )
        if base_versions := [
            str(snapshot.number) for snapshot in self._live_snapshots()[:-1]
        ]:
            version_filter += f" OR version IN ({', '.join(base_versions)})"
        live_log_sql = f"{self._log} WHERE ({version_filter}) AND version > {after}"
        inserts_sql = f"SELECT {', '.join(self._types)} FROM (SELECT * FROM {live_log_sql} AND sign = 1) added"
        if self._last_withdrawal <= self.last_snapshot:
            return inserts_sql
        join_condition = " AND ".join(
            f"added.{column} = withdrawn.{column}" for column in self.key
        )
        return (
            f"{inserts_sql} LEFT ANTI JOIN (SELECT * FROM {live_log_sql} AND sign = -1) withdrawn "
            f"ON {join_condition} AND added.version < withdrawn.version"
        )

    def _typed(self, input_columns: Sequence[str], prefix: str = "") -> list[str]:
        """Build expressions that cast to the table schema, filling missing columns with nulls."""
        return [
            f"CAST({prefix + column if column in input_columns else 'NULL'} AS {dtype}) AS {column}"
            for column, dtype in self._types.items()
        ]

    def _as_row(self, updates_df: DataFrame, side: str) -> str:
        field_exprs = self._typed(
            updates_df.schema[side].dataType.names, prefix=f"{side}."
        )
        return f"if({side} IS NULL, NULL, struct({', '.join(field_exprs)}))"

    def _started(self) -> list[Version]:
        """List all versions in storage, including uncommitted ones."""
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                list_folder(self._spark, self._location),
            ),
        )
        return sorted(Version(int(m[1]), m[2], m[4], int(m[3] or 0)) for m in matches)

    def _path(self, version: Version) -> str:
        return f"{self._location}/{version.folder}"
