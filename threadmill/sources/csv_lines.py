"""Parallel reader for multiline CSV files of any size.

Spark's multiline reader assigns each file to a single task, because a task starting mid-file
cannot know whether it is inside quotes. It also requires consistent line endings within a file.
This reader instead makes two passes over the raw lines. The first summarizes each block for both
possible initial quote states. Chaining the summaries resolves each block's actual state, so the
second pass can assemble records within each partition. Only the few records that span a block or
batch boundary are shuffled.

A block is a Spark file split. Like Spark's own scan plan, the collected summaries have one small
entry per block, regardless of the record count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from threadmill.functions import csv_text
from threadmill.operators.joins import is_small
from threadmill.runtime import new_scratch_path
from threadmill.sources import csv_blocks

UTF_8, WINDOWS_1252 = "UTF-8", "windows-1252"
MAX_RECORD_BYTES = 256 << 20

_DECODERS = {UTF_8: csv_text.from_utf8, WINDOWS_1252: csv_text.from_windows_1252}
_RECORD_KEY = ["file_no", "record_no"]
_FILE_SCHEMA = pa.schema({"file_path": "string", "file_no": "int64"})
_BLOCK_START_SCHEMA = pa.schema(
    [
        *_FILE_SCHEMA,
        ("block", "int64"),
        ("starts_inside", "bool"),
        ("records_before", "int64"),
    ]
)


class MalformedExportError(ValueError):
    """Raised when an export has an unclosed quote or a value that does not match its column type."""


def parse_csv_records(
    spark: SparkSession,
    path: str,
    encoding: str = UTF_8,
    columns: Sequence[str] = ("fields",),
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Parse and materialize a CSV file or folder, returning `file_no`, `record_no` and `columns`.

    `file_no` is 1-based in `list_sorted_files` order, and each header is record 0. LF, CRLF and CR
    line endings may be mixed. Raises `MalformedExportError` before assembling any records if a file
    ends inside quotes, or a quoted field spans whole blocks totaling more than `max_record_bytes`.

    Args:
        columns: SQL expressions to select, evaluated against each record's `fields` array.
    """
    text_df = spark.read.text(path)
    paths = list_sorted_files(text_df)
    file_metadata = pa.table([paths, range(1, len(paths) + 1)], _FILE_SCHEMA)
    summaries_df = _join_lines_with_metadata(text_df, file_metadata).mapInArrow(
        csv_blocks.outcomes, csv_blocks.BLOCK_SUMMARY_SCHEMA
    )
    block_starts = list(
        _compute_block_starts(summaries_df.collect(), paths, max_record_bytes)
    )
    lines_df = _join_lines_with_metadata(
        text_df, pa.Table.from_pylist(block_starts, _BLOCK_START_SCHEMA)
    )

    def parse_fields(records_df: DataFrame, *extra_columns: str) -> DataFrame:
        decoded_df = records_df.selectExpr(
            "*", f"{_DECODERS[encoding]('data')} AS record"
        )
        fields_df = decoded_df.selectExpr(
            "*", f"{csv_text.split_record('record')} AS fields"
        )
        return fields_df.selectExpr(*_RECORD_KEY, *columns, *extra_columns)

    fragments_df = lines_df.mapInArrow(
        csv_blocks.pieces, csv_blocks.FRAGMENT_SCHEMA
    ).selectExpr(
        *_RECORD_KEY,
        "if(whole, piece, NULL) AS data",
        "if(whole, NULL, piece) AS part",
        "if(whole, NULL, (block, run)) AS part_no",
    )
    staging_path = new_scratch_path(spark)
    parsed_df = parse_fields(fragments_df, "part", "part_no")
    parsed_df.write.parquet(staging_path)
    partial_df = (
        spark.read.schema(parsed_df.schema)
        .parquet(staging_path)
        .filter("part IS NOT NULL")
    )
    if not partial_df.isEmpty():
        parse_fields(_reassemble_records(partial_df)).write.parquet(
            staging_path, mode="append"
        )
    staged_df = spark.read.schema(parsed_df.schema).parquet(staging_path)
    return staged_df.filter("part IS NULL").drop("part", "part_no")


def list_sorted_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files in natural sort order (numbers compare numerically)."""
    return sorted(
        df.inputFiles(), key=lambda f: (re.sub(r"\d+", lambda m: m[0].zfill(20), f), f)
    )


def _join_lines_with_metadata(text_df: DataFrame, metadata: pa.Table) -> DataFrame:
    """Join each `line` to its file or `block` metadata.

    Each block stays in a single partition with its line order preserved.
    """
    lookup_df = text_df.sparkSession.createDataFrame(metadata)
    lines_df = text_df.selectExpr(
        "input_file_name() AS file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "binary(value) AS line",
    )
    join_keys = [column for column in lookup_df.columns if column in lines_df.columns]
    if is_small(lookup_df):
        lines_df = lines_df.join(broadcast(lookup_df), join_keys, "left")
    else:
        lines_df = lines_df.join(lookup_df, join_keys, "left").repartition(
            "file_path", "block"
        )
        lines_df = lines_df.sortWithinPartitions("file_no", "block", "line_no")
    file_no_expr = "coalesce(file_no, raise_error(concat(file_path, ' is not among the listed files')))"
    return lines_df.withColumn("file_no", expr(file_no_expr)).drop(
        "file_path", "line_no"
    )


def _compute_block_starts(
    summaries: list[Row], paths: list[str], max_record_bytes: int
) -> Iterator[dict]:
    """Yield each block's initial quote state and the number of records that start before it."""
    for file_no, file_summaries in groupby(
        sorted(summaries), lambda summary: summary.file_no
    ):
        path = paths[file_no - 1]
        in_quotes = False
        n_records = 0
        quoted_bytes = 0
        for summary in file_summaries:
            yield dict(
                zip(
                    _BLOCK_START_SCHEMA.names,
                    (path, file_no, summary.block, in_quotes, n_records),
                )
            )
            n_started = summary.n_records[in_quotes]
            quoted_bytes = (
                quoted_bytes + summary.n_bytes if in_quotes and not n_started else 0
            )
            if quoted_bytes > max_record_bytes:
                raise MalformedExportError(
                    f"{path}: a quoted field runs on for more than {max_record_bytes} bytes"
                )
            in_quotes = summary.ends_inside[in_quotes]
            n_records = n_records + n_started
        if in_quotes:
            raise MalformedExportError(f"{path}: the file ends inside quotes")


def _reassemble_records(fragments_df: DataFrame) -> DataFrame:
    sorted_fragments = (
        "CAST(sort_array(collect_list((part_no, part))).part AS array<string>)"
    )
    return fragments_df.groupBy(_RECORD_KEY).agg(
        expr(rf"binary(array_join({sorted_fragments}, '\n')) AS data")
    )
