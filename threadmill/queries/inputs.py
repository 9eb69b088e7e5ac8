"""Input helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.integrity import build_clean_tables
from threadmill.plans.loading import load
from threadmill.schema import FORUM_TABLES, TableSpec
from threadmill.sources.database import Database
from threadmill.sources.exports import read_export, read_exports


def read_forum_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = FORUM_TABLES
) -> dict[str, DataFrame]:
    """Return the tables a load would produce, without long text. Only used columns are read."""
    return build_clean_tables(
        read_exports(spark, data_dir, table_names), long_text=False
    )


def load_scratch_database(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Database:
    """Load the given tables (all six by default) into a scratch database and return it."""
    db = Database.scratch(spark)
    load(
        db, read_exports(spark, data_dir, [spec.name for spec in specs] or FORUM_TABLES)
    )
    return db


def read_questions_and_tags(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the question export and the tag list."""
    return read_export(spark, data_dir, "question_posts"), read_export(
        spark, data_dir, "tag_names"
    )
