"""Reports on the records stored, rejected and repaired when loading a folder of exports."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import audit
from threadmill.operators.integrity import Tables, build_clean_tables, get_loadable_keys
from threadmill.operators.joins import union_by_name
from threadmill.plans import loading
from threadmill.queries.inputs import load_scratch_database
from threadmill.schema import (
    BADGES,
    COMMENTS,
    FORUM_TABLES,
    HISTORY,
    POSTS,
    USERS,
    VOTES,
    TableSpec,
)
from threadmill.sources.database import Database
from threadmill.sources.exports import read_export, read_exports


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user table: one repaired row per user, from their earliest record."""
    return _load_and_read_table(spark, data_dir, USERS)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the post table: one repaired row per post whose owner exists."""
    return _load_and_read_table(spark, data_dir, POSTS, USERS)


def load_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the badge table: one repaired row per award whose user exists."""
    return _load_and_read_table(spark, data_dir, BADGES, USERS)


def load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comment table: one repaired row per comment with a loaded post and author."""
    return _load_and_read_table(spark, data_dir, COMMENTS, POSTS, USERS)


def load_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the revision table: one repaired row per revision with a loaded post and editor."""
    return _load_and_read_table(spark, data_dir, HISTORY, POSTS, USERS)


def load_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vote table: one repaired row per vote on a loaded post, regardless of voter."""
    return _load_and_read_table(spark, data_dir, VOTES, POSTS, USERS)


def load_forum_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables and count the input, orphaned, duplicate and loaded records."""
    return loading.load_and_account(
        Database.scratch(spark), read_exports(spark, data_dir)
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: interrupt a load, resume from storage alone and list the loaded keys."""
    exports = read_exports(spark, data_dir)
    interrupted_db = Database.scratch(spark)
    list(islice(loading.load_in_tiers(interrupted_db, exports), 2))
    interrupted_db.detach()

    resumed_db = Database(spark, interrupted_db.name, interrupted_db.location)
    loading.load(resumed_db, exports)
    return _union_table_keys(resumed_db.forum(), "seq_no")


def load_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries incrementally and list each stored row with its source record."""
    db = Database.scratch(spark)
    list(loading.load_deliveries(db, read_exports(spark, data_dir)))
    return _union_table_keys(db.forum(), "delivery_no", "seq_no")


def delivery_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, orphaned, duplicate and loaded records per delivery and table."""
    exports = read_exports(spark, data_dir)
    return loading.load_deliveries_and_account(Database.scratch(spark), exports)


def recover_late_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with late-arriving parents that a full load backfills after the deliveries."""
    db = Database.scratch(spark)
    exports = read_exports(spark, data_dir)
    list(loading.load_deliveries(db, exports))
    return _union_table_keys(loading.load(db, exports), "seq_no", "delivery_no")


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV files into the loaded forum and list new rows with file and record numbers."""
    files = read_export(spark, data_dir, "csv_files")
    inserted_rows = loading.ingest_files(load_scratch_database(spark, data_dir), files)
    return _union_table_keys(inserted_rows, "file_no", "seq_no AS record_no")


def create_tables_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table creation twice on a database holding only users and describe its six tables."""
    db = load_scratch_database(spark, data_dir, USERS)
    db.forum()
    return loading.describe_tables(Database(spark, db.name, db.location))


def load_rejects(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Quarantine every record that a load rejects and list each with its rejection reason."""
    db = db or Database.scratch(spark)
    loading.load_and_account(db, read_exports(spark, data_dir), keep_skipped=True)
    return db.read(loading.QUARANTINE).select(
        "table_name", "seq_no", "row_id", "reason"
    )


def load_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defaulted, truncated, clamped and invalid-date values in each loaded column."""
    exports = read_exports(spark, data_dir)
    return audit.count_repairs(exports, build_clean_tables(exports, long_text=False))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned raw records for each of the seven foreign keys."""
    exports = read_exports(spark, data_dir)
    return audit.audit_foreign_keys(exports, get_loadable_keys(exports))


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, whether their records differ and which record is kept."""
    exports = read_exports(spark, data_dir)
    return audit.report_duplicate_keys(exports, get_loadable_keys(exports))


def _load_and_read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, *parents: TableSpec
) -> DataFrame:
    return (
        load_scratch_database(spark, data_dir, spec, *parents)
        .read(spec.name)
        .select(spec.columns)
    )


def _union_table_keys(tables: Tables, *columns: str) -> DataFrame:
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name", f"{FORUM_TABLES[name].key} AS row_id", *columns
        )
        for name, df in tables.items()
    )
