"""Read and write CSV files and folders with header rows, preserving free-text fields."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from threadmill.functions import csv_text
from threadmill.functions.literals import string
from threadmill.operators.joins import lookup_join
from threadmill.runtime import list_folder, materialize
from threadmill.schema import ARRIVAL_ORDER, TableSpec
from threadmill.sources.csv_lines import (
    UTF_8,
    MalformedExportError,
    list_sorted_files,
    parse_csv_records,
)

_LF = "\n"

# Spark's defaults treat a backslash as an escape and trim values when writing.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-.*\.csv.*|_SUCCESS.*|_temporary)")

# Non-string type -> (builder for a SQL cast that is null on failure, description for errors).
_CONVERSIONS = {
    "bigint": (csv_text.to_integer, "an integer"),
    "double": ("try_cast({} AS double)".format, "a number"),
    "timestamp_ntz": ("try_cast({} AS timestamp_ntz)".format, "a time"),
}


def write_csv(df: DataFrame, folder: str, quote_all: bool = True) -> None:
    """Write a UTF-8 CSV folder with headers and LF line endings, overwriting any previous export.

    Raises `FileExistsError` if the folder contains anything else. Disable `quote_all` for smaller
    files if no value contains a carriage return.
    """
    existing_files = list_folder(df.sparkSession, folder)
    if unexpected_files := [
        name for name in existing_files if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{folder} is not an earlier export: it holds {unexpected_files[0]}"
        )
    # With a single column, an unquoted null would be an empty line, which is skipped on read.
    quote_all = quote_all or len(df.columns) == 1
    df.write.csv(
        folder, mode="overwrite", quoteAll=quote_all, lineSep=_LF, **_CSV_OPTIONS
    )


def read_exported_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read `write_csv` output with Spark's built-in reader, inferring the schema if none is given.

    Empty fields are null, and line breaks inside fields are normalized to LF. Disable `multiline`
    if no field contains a line break, so that files can be split across tasks.
    """
    df = spark.read.csv(
        folder,
        schema,
        inferSchema=True,
        multiLine=multiline,
        lineSep=_LF,
        **_CSV_OPTIONS,
    )
    # Header names can contain any character, so use temporary positional aliases.
    aliases = [f"c{position}" for position in range(len(df.columns))]
    select_exprs = [
        csv_text.normalize_newlines(alias) if dtype == "string" else alias
        for alias, (_, dtype) in zip(aliases, df.dtypes)
    ]
    return df.toDF(*aliases).selectExpr(*select_exprs).toDF(*df.columns)


def read_csv(spark: SparkSession, path: str, encoding: str = UTF_8) -> DataFrame:
    """Read arbitrary CSV files by header name, inferring the schema from all values.

    A column is inferred as bigint or double if all its values parse as that type, and as string
    otherwise. Column order may differ between files, and missing columns are filled with nulls.
    Line breaks inside headers and fields are normalized to LF.
    """
    records_df, headers_df = _read_with_headers(spark, path, encoding)
    names_df = headers_df.selectExpr("file_no", "posexplode(header) AS (place, name)")
    first_seen_df = names_df.groupBy("name").agg(
        expr("min(struct(file_no, place)) AS first")
    )
    is_number = f"{csv_text.is_decimal('cell')}"
    widened_types_df = (
        records_df.selectExpr("inline(arrays_zip(header, fields)) AS (name, cell)")
        .filter(f"cell NOT IN ('0', '1') AND {csv_text.is_malformed_integer('cell')}")
        .groupBy("name")
        .agg(expr(f"if(every({is_number}), 'double', 'string') AS kind"))
    )
    columns = (
        first_seen_df.join(widened_types_df, "name", "left").sort("first").collect()
    )
    select_exprs = [
        _cast_expr(_field_by_name_expr(*c.name), c.kind or "bigint") for c in columns
    ]
    return records_df.selectExpr(*select_exprs).toDF(
        *(column.name.text for column in columns)
    )


def read_by_name(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str],
    encoding: str = UTF_8,
) -> DataFrame:
    """Read selected CSV columns as strings by header name, along with `file_no` and `seq_no`.

    `column_mapping` maps header names to output column names. Raises `MalformedExportError` if a
    file is missing any of the headers.
    """
    records_df, headers_df = _read_with_headers(spark, path, encoding)
    missing_header_cases = " ".join(
        f"WHEN NOT array_contains(header.text, {string(n)}) THEN {string(f'it has no column {n}')}"
        for n in column_mapping
    )
    _raise_on_malformed_records(
        headers_df.selectExpr(
            "*", "0 AS seq_no", f"CASE {missing_header_cases} END AS fault"
        ),
        path,
    )
    return records_df.selectExpr(
        *(f"{_field_by_name_expr(n)} AS {c}" for n, c in column_mapping.items()),
        *ARRIVAL_ORDER,
    )


def read_by_position(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read typed CSV columns by position, ignoring header names, along with `file_no` and `seq_no`.

    The files are parsed once, eagerly. An unclosed quote or a failed cast raises
    `MalformedExportError`, so no part of a malformed export is processed downstream.
    """
    field_exprs = {
        column: f"get(fields, {position})"
        for position, column in enumerate(column_types)
    }
    error_exprs = [
        f"if({_cast_expr(field_exprs[column], dtype)} IS NULL, concat("
        f"""'{column} is not {_CONVERSIONS[dtype][1]}: ', "'", {field_exprs[column]}, "'"), NULL)"""
        for column, dtype in column_types.items()
        if dtype != "string"
    ]
    cast_exprs = [
        f"{_cast_expr(field_exprs[column], dtype)} AS {column}"
        for column, dtype in column_types.items()
    ]
    first_error_expr = f"coalesce({', '.join([*error_exprs, 'string(NULL)'])}) AS fault"
    records_df = parse_csv_records(
        spark, path, columns=[*cast_exprs, first_error_expr]
    ).filter("record_no > 0")
    records_df = records_df.selectExpr(
        *column_types, "file_no", "record_no AS seq_no", "fault"
    )
    return _raise_on_malformed_records(records_df, path)


def read_records(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a forum table's CSV export by position, using the schema of its raw Parquet export."""
    records_df = read_by_position(spark, path, spec.raw_types)
    return records_df.selectExpr(
        *spec.columns, "int(NULL) AS delivery_no", *ARRIVAL_ORDER
    )


def _read_with_headers(
    spark: SparkSession, path: str, encoding: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records joined to their file's `header`, and a DataFrame of just the headers.

    Each header entry is a struct of the column name (`text`) and the number of earlier
    occurrences of that name (`n_before`), which disambiguates duplicates.
    """
    parsed_df = parse_csv_records(spark, path, encoding).withColumnRenamed(
        "record_no", "seq_no"
    )
    occurrence_expr = (
        "size(filter(slice(fields, 1, place), earlier -> earlier <=> name))"
    )
    entry_lambda = f"(name, place) -> struct(coalesce(name, '') AS text, {occurrence_expr} AS n_before)"
    headers_df = parsed_df.filter("seq_no = 0").selectExpr(
        "file_no", f"transform(fields, {entry_lambda}) header"
    )
    headers_df = materialize(headers_df)
    return (
        lookup_join(
            parsed_df.filter("seq_no > 0"), headers_df, "file_no", "inner", ["seq_no"]
        ),
        headers_df,
    )


def _field_by_name_expr(header_name: str, occurrence: int = 0) -> str:
    header_entry = f"struct({string(header_name)} AS text, {occurrence} AS n_before)"
    return f"get(fields, int(array_position(header, {header_entry})) - 1)"


def _cast_expr(field_expr: str, dtype: str) -> str:
    return field_expr if dtype == "string" else _CONVERSIONS[dtype][0](field_expr)


def _raise_on_malformed_records(records_df: DataFrame, path: str) -> DataFrame:
    """Raise on the first non-null `fault`, naming its file; otherwise drop the `fault` column."""
    if (
        first_error := records_df.filter("fault IS NOT NULL")
        .select("fault", *ARRIVAL_ORDER)
        .sort(*ARRIVAL_ORDER)
        .first()
    ):
        file_path = list_sorted_files(records_df.sparkSession.read.text(path))[
            first_error.file_no - 1
        ]
        raise MalformedExportError(f"{file_path}: {first_error.fault}")
    return records_df.drop("fault")
