"""Read and write directories of `.warc.gz` files on any file system that Spark supports."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.llm.texts import utf8
from threadmill.llm.warc.records import (
    read_captures,
    build_compressed_record,
    compress_gzip_member,
)
from threadmill.operators.joins import lookup_join
from threadmill.runtime import run_concurrently, get_file_system, materialize

ARCHIVE_BYTES = 64 << 20
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
_RECORD_BATCH_SIZE = 512


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 1,
) -> None:
    """Write one WARC record per row to a new directory, deduplicating payloads.

    Among pages with identical payloads, the one with the largest `page_id` becomes the `response`
    and the rest become `revisit` records that refer to it. Exact duplicates of that row are also
    written as responses.

    Args:
        pages: DataFrame with `page_id`, `url`, `html` and optional `captured_at` (default: now).
            The payload is the UTF-8 HTML, or empty if null. Spaces, control characters and
            angle brackets in a URL are percent-encoded, and an empty URL is read back as null.
        min_revisit_bytes: payloads smaller than this are never deduplicated.
        archive_bytes: target file size at which a task rolls over to a new file.
        level: gzip compression level, from 1 (fastest) to 9.
    """
    now = lit(datetime.now(UTC).replace(microsecond=0))
    has_timestamp = dict(pages.dtypes).get("captured_at", "").startswith("timestamp")
    captured_at = (
        coalesce(col("captured_at").cast("timestamp"), now) if has_timestamp else now
    )
    captures = pages.select(
        struct("page_id", "url", captured_at.alias("captured_at")).alias("capture"),
        unhex(sha1(utf8("html"))).alias("sha1"),
        utf8("html").alias("payload"),
    )
    originals = materialize(
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("capture").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )

    def encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_written = 0
        for batch in batches:
            for start in range(0, len(batch), _RECORD_BATCH_SIZE):
                lines, segments = [], []
                for row in batch.slice(start, _RECORD_BATCH_SIZE).to_pylist():
                    lines.append(
                        _strip_trailing_zero(
                            build_compressed_record(**row, level=level)
                        )
                    )
                    segments.append(bytes_written // archive_bytes)
                    bytes_written += len(lines[-1])
                yield pa.record_batch({"line": lines, "segment": segments})

    (
        lookup_join(captures, originals, "sha1", "left", ["capture"])
        .selectExpr(
            "capture", "nullif(original, capture) AS original", "sha1", "payload"
        )
        .mapInArrow(encode_records, "line binary, segment bigint")
        .selectExpr("string(line)", "segment")
        .write.partitionBy("segment")
        .text(output_dir, compression="none", lineSep="\0")
    )
    _rename_part_files(pages.sparkSession, output_dir)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read responses and revisits as `CAPTURE_SCHEMA` plus each response's `payload`.

    Response digests and lengths are computed from the payload bytes. A corrupt archive fails the
    job with an error naming the file. Archives from other tools are supported but lack page IDs.
    """

    def decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in iter_archives(batches):
            for chunk in batched(records, _RECORD_BATCH_SIZE):
                yield pa.RecordBatch.from_pylist(list(chunk), _RECORD_SCHEMA)

    return read_archive_files(spark, input_dir).mapInArrow(
        decode_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `page_id`, `url`, `captured_at` and `html` per capture, resolving revisits by digest.

    `html` is null for a revisit whose original response is not in the directory.
    """
    records = materialize(read_records(spark, input_dir), partition_by="record_type")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    revisit_digests = revisits.select("payload_digest").distinct()
    location_cols = ["archive", "offset"]
    payloads = materialize(
        lookup_join(
            responses, revisit_digests, "payload_digest", "left_semi", location_cols
        )
        .select("payload_digest", "payload")
        .dropDuplicates(["payload_digest"])
    )
    resolved_revisits = lookup_join(
        revisits, payloads, "payload_digest", "left", location_cols
    )
    return responses.unionByName(resolved_revisits).selectExpr(
        "page_id", "url", "captured_at", "string(payload) AS html"
    )


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each archive's `path` and `content`. Tasks load one file at a time, up to 2 GB each."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(input_dir, pathGlobFilter="*.{warc,warc.gz}").select(
        "path", "content"
    )


def iter_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Yield a record iterator for each row of `read_archive_files`. Runs on the executors."""
    for batch in batches:
        for path, content in zip(*batch.columns):
            yield _parse_archive(path.as_py(), memoryview(content.as_buffer()))


def _parse_archive(path: str, content: memoryview) -> Iterator[dict]:
    try:
        for record in read_captures(content):
            yield record | {"archive": path}
    except (ValueError, zlib.error) as error:
        raise ValueError(f"{path} is damaged: {error}") from error


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark's text writer restores as `lineSep`.

    The text writer uses Spark's commit protocol, so retried tasks leave no partial files. A member
    ends with the high byte of its uncompressed size. That byte is nonzero only for rare members of
    16 MB or more, in which case an empty member is appended to supply the trailing zero.
    """
    return (member + compress_gzip_member(b"", 1) if member[-1] else member)[:-1]


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    """Change the extension of the text writer's part files from `.txt` to `.warc.gz`."""
    fs, root = get_file_system(spark, output_dir)
    listing, paths = fs.listFiles(root, True), []
    while listing.hasNext():
        paths.append(listing.next().getPath().toString())

    def rename(path: str) -> None:
        _, target_path = get_file_system(spark, path.removesuffix(".txt") + ".warc.gz")
        if not fs.rename(get_file_system(spark, path)[1], target_path):
            raise OSError(f"Cannot rename {path}")

    run_concurrently(spark, rename, [path for path in paths if path.endswith(".txt")])
