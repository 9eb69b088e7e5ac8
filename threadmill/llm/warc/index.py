"""Build a capture index ordered by URL key and timestamp, using an external merge sort.

Each archive's captures are sorted into a run by the task that reads it. The runs are materialized
and range-partitioned on shared boundaries, and each shard merges its slices with a loser tree.
Concatenating the shards in order gives the full index. Boundaries include the timestamp, archive
and offset, so a heavily captured URL can span multiple shards instead of causing skew.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC
from itertools import pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.llm.warc.archives import (
    CAPTURE_SCHEMA,
    read_archive_files,
    iter_archives,
)
from threadmill.llm.warc.records import url_key
from threadmill.operators.joins import get_shuffle_partitions
from threadmill.runtime import materialize

SHARD_CAPTURES = 200_000
_SAMPLES_PER_SHARD = 20
_ENTRY_SCHEMA = pa.schema(
    [("sort_key", pa.binary()), ("url_key", pa.string()), *CAPTURE_SCHEMA]
)
_SLICE_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("entries", pa.list_(pa.struct(_ENTRY_SCHEMA)))]
)
_INDEX_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("position", pa.int64()), *_ENTRY_SCHEMA.remove(0)]
)


def index_captures(
    spark: SparkSession, input_dir: str, shard_captures: int = SHARD_CAPTURES
) -> DataFrame:
    """Build an index with one row per response or revisit in the archives under `input_dir`.

    Returns `shard`, `position`, `url_key` and the `CAPTURE_SCHEMA` columns. Sorting by the first
    two orders captures by URL key and timestamp, then archive and offset, with null URLs first.

    Args:
        shard_captures: approximate maximum number of captures merged by one task.
    """
    files = read_archive_files(spark, input_dir)
    runs = materialize(
        files.mapInArrow(_build_sorted_runs, from_arrow_schema(_ENTRY_SCHEMA))
    )
    boundaries = spark.sparkContext.broadcast(
        _compute_shard_boundaries(runs, shard_captures)
    )

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_slice_runs(batch, boundaries.value) for batch in batches)

    slices = runs.mapInArrow(split_by_shard, from_arrow_schema(_SLICE_SCHEMA))
    return slices.groupBy("shard").applyInArrow(
        _merge_shard, from_arrow_schema(_INDEX_SCHEMA)
    )


def capture_histories(index: DataFrame) -> DataFrame:
    """Aggregate capture and version counts, time range and first index position per `url_key`."""
    return index.groupBy("url_key").agg(
        count("*").alias("n_captures"),
        count_distinct("payload_digest").alias("n_versions"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        F.min(struct("shard", "position")).alias("starts_at"),
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item.

    Each internal node stores the loser of its comparison. When the winning run advances, only its
    leaf-to-root path is updated. The merge is stable: equal items are emitted in run order.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next(run_index: int) -> tuple:
        """Return `(exhausted, item, run_index)` for the next item, so exhausted runs sort last."""
        for item in iterators[run_index]:
            return False, item, run_index
        return True, None, run_index

    winners = [None] * n_runs + [read_next(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_index = winners[1] if runs else (True, None, 0)
    while not exhausted:
        yield item
        winner = read_next(run_index)
        node = n_runs + run_index
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        exhausted, item, run_index = winner


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in iter_archives(batches):
        run = sorted(map(_entry, records), key=itemgetter("sort_key"))
        yield pa.RecordBatch.from_pylist(run, _ENTRY_SCHEMA)


def _entry(record: dict) -> dict:
    key = url_key(record["url"])
    timestamp = record["captured_at"].astimezone(UTC).isoformat(timespec="microseconds")
    sort_key = f"{key} {timestamp} {record['archive']} {record['offset']:012d}".encode()
    return record | {"sort_key": sort_key, "url_key": key, "payload": None}


def _compute_shard_boundaries(runs: DataFrame, shard_captures: int) -> list[bytes]:
    """Return the lower bound of each shard after the first, evenly spaced in a sorted key sample.

    The sample is sorted on the executors, so only one key per shard is collected to the driver.
    """
    n_captures = runs.count()
    n_shards = max(get_shuffle_partitions(runs), math.ceil(n_captures / shard_captures))
    sample_modulus = max(1, n_captures // (n_shards * _SAMPLES_PER_SHARD))
    step = max(1, n_captures // (n_shards * sample_modulus))
    sampled = runs.select("sort_key").where(
        f"pmod(xxhash64(sort_key), {sample_modulus}) = 0"
    )
    boundaries = sampled.sort("sort_key").where(
        (monotonically_increasing_id() + 1) % step == 0
    )
    return [bytes(row.sort_key) for row in boundaries.collect()]


def _slice_runs(entries: pa.RecordBatch, boundaries: list[bytes]) -> pa.RecordBatch:
    """Split entries at run and shard boundaries, returning one row per slice."""
    keys = entries["sort_key"].to_pylist()
    shards = [bisect_right(boundaries, key) for key in keys]
    starts = [
        i
        for i in range(len(keys))
        if not i or shards[i] != shards[i - 1] or keys[i] < keys[i - 1]
    ]
    slices = pa.ListArray.from_arrays([*starts, len(keys)], entries.to_struct_array())
    slice_shards = pa.array([shards[i] for i in starts], pa.int64())
    return pa.record_batch([slice_shards, slices], _SLICE_SCHEMA.names)


def _merge_shard(slices: pa.Table) -> pa.Table:
    entry_lists = slices["entries"].combine_chunks()
    entries = pa.Table.from_struct_array(entry_lists.values)
    keys = entries["sort_key"].to_pylist()
    runs = [
        zip(keys[a:b], range(a, b))
        for a, b in pairwise(entry_lists.offsets.to_pylist())
    ]
    merged = entries.drop_columns("sort_key").take(
        [row_index for _, row_index in merge_runs(runs)]
    )
    order_cols = [
        pa.repeat(slices["shard"][0], len(merged)),
        pa.array(range(len(merged)), pa.int64()),
    ]
    return pa.table([*order_cols, *merged.columns], _INDEX_SCHEMA.names).cast(
        _INDEX_SCHEMA
    )
