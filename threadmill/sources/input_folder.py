"""Read Parquet or CSV exports from a job's input folder."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.csv_text import to_integer
from threadmill.runtime import run_concurrently, list_folder
from threadmill.schema import EXPORT_SCHEMAS, FORUM_TABLES
from threadmill.sources.csv_folders import read_by_name, read_by_position, read_records
from threadmill.sources.csv_lines import WINDOWS_1252
from threadmill.sources.exports import read_export


def list_available_exports(
    spark: SparkSession, folder: str, names: Collection[str] = FORUM_TABLES
) -> list[str]:
    """Return the `names` with an export in the folder. Raises `FileNotFoundError` if none exist."""
    existing_files = set(list_folder(spark, folder))
    if available := [
        name for name in names if existing_files & {f"{name}.parquet", f"{name}.csv"}
    ]:
        return available
    raise FileNotFoundError(f"{folder} has no export named {' or '.join(names)}")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` if it exists, falling back to `<name>.csv`.

    Forum table CSVs are UTF-8, with columns mapped by position. Questions are Windows-1252 with
    the headers `Id` and `Tags`; the tag list has the header `Tag` and is numbered in file order.
    Delete requests and probe users are also mapped by position. Raises `MalformedExportError` if a
    file is malformed.
    """
    list_available_exports(spark, folder, [name])
    if f"{name}.parquet" in list_folder(spark, folder):
        return read_export(spark, folder, name)
    path = f"{folder}/{name}.csv"
    if name in FORUM_TABLES:
        return read_records(spark, path, FORUM_TABLES[name])
    if name == "question_posts":
        questions_df = read_by_name(
            spark, path, {"Id": "id_text", "Tags": "tag_list"}, WINDOWS_1252
        )
        return questions_df.selectExpr(
            f"{to_integer('id_text')} AS post_id", "tag_list"
        )
    if name == "tag_names":
        tags_df = read_by_name(spark, path, {"Tag": "tag_name"})
        return tags_df.selectExpr(
            "shiftleft(file_no, 33) + seq_no AS seq_no", "tag_name"
        )
    if name == "csv_files":
        raise FileNotFoundError(
            f"{folder} has no csv_files.parquet; raw files cannot come as CSV"
        )
    column_types = dict(column.split() for column in EXPORT_SCHEMAS[name].split(", "))
    return read_by_position(spark, path, column_types).select(*column_types)


def read_inputs(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several exports, parsing CSV exports concurrently."""
    return run_concurrently(spark, lambda name: read_input(spark, folder, name), names)
