"""Reports that read, validate and write CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.integrity import repair_records
from threadmill.plans.loading import report_rejected_files
from threadmill.runtime import materialize, new_scratch_path
from threadmill.schema import HISTORY, USERS
from threadmill.sources import csv_blobs
from threadmill.sources.csv_folders import read_exported_csv, write_csv
from threadmill.sources.database import Database
from threadmill.sources.exports import read_export


def csv_read_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record in the raw UTF-8 forum files into positional string fields."""
    return csv_blobs.parse_fields_by_position(
        csv_blobs.split_forum_files(_read_csv_files(spark, data_dir))
    )


def csv_read_windows_1252(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID, title and tags of every record in the Windows-1252 question files."""
    return csv_blobs.read_questions(_read_csv_files(spark, data_dir))


def csv_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single schema for all question files from their headers and all their values."""
    return csv_blobs.infer_column_types(
        csv_blobs.split_question_files(_read_csv_files(spark, data_dir))
    )


def csv_validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each forum file and locate the first invalid integer in each rejected file."""
    validated_files = csv_blobs.validate_files(
        csv_blobs.split_forum_files(_read_csv_files(spark, data_dir))
    )
    return validated_files.drop("records")


def csv_coerce_users(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Cast and repair every record in the valid user files.

    Rejected files are counted in the log and listed in the database's `refused_files` table.
    """
    user_files = csv_blobs.split_forum_files(
        _read_csv_files(spark, data_dir), [USERS.name]
    )
    validated_files = materialize(csv_blobs.validate_files(user_files))
    report_rejected_files(db or Database.scratch(spark), validated_files)
    users = repair_records(
        csv_blobs.get_accepted_records(validated_files, USERS), USERS
    )
    return users.selectExpr("file_no", "seq_no AS record_no", *USERS.columns)


def csv_write_round_trip(
    spark: SparkSession, data_dir: str, db: Database | None = None
) -> DataFrame:
    """Write the raw revisions, including free-text columns, to a CSV folder and read them back."""
    revisions = read_export(spark, data_dir, HISTORY.name).drop("file_no")
    output_path = db.path(f"{HISTORY.name}.csv") if db else new_scratch_path(spark)
    write_csv(revisions, output_path)
    return read_exported_csv(spark, output_path, revisions.schema)


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "csv_files")
