"""Batch and streaming readers for raw Parquet forum exports, always with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from threadmill.schema import EXPORT_SCHEMAS, FORUM_TABLES


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a file or a folder of files."""
    df = spark.read.schema(EXPORT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    return _with_provenance(df, name)


def read_exports(
    spark: SparkSession, folder: str, names: Iterable[str] = FORUM_TABLES
) -> dict[str, DataFrame]:
    """Read several exports by table name; by default the six forum tables."""
    return {name: read_export(spark, folder, name) for name in names}


def stream_export(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive in `<folder>/<name>.parquet/` or its subfolders."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_provenance(reader.parquet(f"{folder}/{name}.parquet"), name)


def _with_provenance(df: DataFrame, name: str) -> DataFrame:
    """Add a constant `file_no` to forum tables, as a Parquet export has a single record sequence."""
    return df.selectExpr("*", "0L AS file_no") if name in FORUM_TABLES else df
