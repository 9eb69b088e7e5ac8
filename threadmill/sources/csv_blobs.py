"""Parse CSV files stored as binary blobs, one per `(file_no, feed, file_bytes)` row.

Each file is parsed and validated within its own row, so reading needs no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from threadmill.functions import csv_text
from threadmill.functions.literals import string
from threadmill.schema import FORUM_TABLES, TableSpec

QUESTION_FEED = "question_posts"
QUESTION_COLUMNS = {"Id": "id_text", "Title": "title", "Tags": "tag_list"}


def split_forum_files(
    files: DataFrame, feeds: Iterable[str] = FORUM_TABLES
) -> DataFrame:
    """Split the UTF-8 forum feed files into `file_no, feed, header, records`."""
    return _split_header_and_records(
        files.filter(col("feed").isin(*feeds)), csv_text.from_utf8("file_bytes")
    )


def split_question_files(files: DataFrame) -> DataFrame:
    """Split the Windows-1252 question files into `file_no, feed, header, records`."""
    question_files = files.filter(col("feed") == QUESTION_FEED)
    return _split_header_and_records(
        question_files, csv_text.from_windows_1252("file_bytes")
    )


def parse_fields_by_position(parsed_files: DataFrame) -> DataFrame:
    """Return one row per forum record, with string columns `field_1`, `field_2` and so on.

    Fields that are missing or beyond the feed's column count are null.
    """
    field_counts = {name: len(spec.fields) for name, spec in FORUM_TABLES.items()}
    field_count_expr = _case_by_feed_expr(field_counts)
    field_exprs = [
        f"if({position} < {field_count_expr}, get(fields, {position}), NULL) AS field_{position + 1}"
        for position in range(max(field_counts.values()))
    ]
    return _explode_records(parsed_files, "feed").selectExpr(
        "file_no", "record_no", "feed", *field_exprs
    )


def parse_fields_by_name(
    parsed_files: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per record. `columns` maps header names, in any order, to output names."""
    positions = ", ".join(
        f"int(array_position(header, {string(name)})) - 1" for name in columns
    )
    indexed_files = parsed_files.selectExpr(
        "file_no", "records", f"array({positions}) AS places"
    )
    field_exprs = [
        f"get(fields, places[{i}]) AS {name}" for i, name in enumerate(columns.values())
    ]
    return _explode_records(indexed_files, "places").selectExpr(
        "file_no", "record_no", *field_exprs
    )


def read_questions(files: DataFrame) -> DataFrame:
    """Read the question files as `file_no, record_no, id_text, title, tag_list` records."""
    return parse_fields_by_name(split_question_files(files), QUESTION_COLUMNS)


def validate_files(parsed_files: DataFrame) -> DataFrame:
    """Validate each forum file, keeping its records. Any malformed integer rejects the file."""
    bad_field_expr = _case_by_feed_expr(
        {name: _first_malformed_field_expr(spec) for name, spec in FORUM_TABLES.items()}
    )
    validated_files = parsed_files.selectExpr(
        "*", f"transform(records, fields -> {bad_field_expr}) AS faults"
    )
    return validated_files.selectExpr("*", "array_compact(faults) AS found").selectExpr(
        "file_no",
        "feed",
        "bigint(size(records)) AS n_records",
        "bigint(size(found)) AS n_bad_records",
        "size(found) = 0 AS accepted",
        "array_position(faults, get(found, 0)) AS first_bad_record",
        "get(found, 0) AS first_bad_field",
        "records",
    )


def get_accepted_records(validated_files: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the records from a feed's accepted files in that table's raw export schema.

    `seq_no` is the record's number within its file.
    """
    # A filter on `accepted` would be pushed down below the CSV parsing and evaluate it again.
    feed_records = validated_files.filter(col("feed") == spec.name).selectExpr(
        "file_no", "if(accepted, records, NULL) AS records"
    )
    field_exprs = []
    for position, field in enumerate(spec.fields):
        text_expr = f"get(fields, {position})"
        field_exprs.append(
            f"{f'bigint({text_expr})' if field.is_number else text_expr} AS {field.name}"
        )
    return _explode_records(feed_records).selectExpr(
        *field_exprs, "int(NULL) AS delivery_no", "file_no", "record_no AS seq_no"
    )


def infer_column_types(parsed_files: DataFrame) -> DataFrame:
    """Infer a merged schema across files as `column_name, n_files, n_values, inferred_type`.

    A column is `bigint` if every value in every file parses as one, `double` if every value
    is numeric, and `string` otherwise. A column with no values is `string`.
    """
    columns = parsed_files.selectExpr(
        """inline(transform(header, (name, place) -> named_struct(
            'column_name', name,
            'is_first', array_position(header, name) = place + 1,
            'cells', array_compact(transform(records, fields -> get(fields, place))))))"""
    )
    column_stats = (
        columns.filter("column_name IS NOT NULL")
        .groupBy("column_name")
        .agg(
            expr("count_if(is_first) AS n_files"),
            expr("sum(size(cells)) AS n_values"),
            expr(
                f"every(forall(cells, c -> {csv_text.to_integer('c')} IS NOT NULL)) AS whole"
            ),
            expr(f"every(forall(cells, c -> {csv_text.is_decimal('c')})) AS numeric"),
        )
    )
    return column_stats.selectExpr(
        "column_name",
        "n_files",
        "n_values",
        """CASE WHEN n_values = 0 OR NOT numeric THEN 'string'
                WHEN whole THEN 'bigint' ELSE 'double' END AS inferred_type""",
    )


def _split_header_and_records(files: DataFrame, text_expr: str) -> DataFrame:
    lines = files.selectExpr(
        "file_no", "feed", f"{csv_text.split_file(text_expr)} AS lines"
    )
    return lines.selectExpr(
        "file_no",
        "feed",
        "get(lines, 0) AS header",
        "slice(lines, 2, size(lines)) AS records",
    )


def _explode_records(parsed_files: DataFrame, *extra_columns: str) -> DataFrame:
    # `posexplode_outer` stops Catalyst from inferring a size filter, which would reparse the CSV.
    exploded = parsed_files.selectExpr(
        "file_no", *extra_columns, "posexplode_outer(records) AS (place, fields)"
    )
    return exploded.filter("place IS NOT NULL").selectExpr(
        "file_no", *extra_columns, "place + 1L AS record_no", "fields"
    )


def _first_malformed_field_expr(spec: TableSpec) -> str:
    cases = [
        f"WHEN {csv_text.is_malformed_integer(f'get(fields, {position})')} THEN {position + 1}"
        for position, field in enumerate(spec.fields)
        if field.is_number
    ]
    return f"CASE {' '.join(cases)} END"


def _case_by_feed_expr(values_by_feed: Mapping[str, object]) -> str:
    cases = " ".join(
        f"WHEN '{feed}' THEN {value}" for feed, value in values_by_feed.items()
    )
    return f"CASE feed {cases} END"
