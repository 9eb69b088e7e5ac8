"""Skew-resistant joins for tables of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from threadmill.runtime import materialize, new_scratch_path

# Keys above this fraction of the rows are salted. Adaptive query execution handles milder skew.
HOT_KEY_FRACTION = 0.001
_SALTS_PER_TASK = 64
# Range pruning only applies when the table is at least this many times larger than the key set.
_MIN_PRUNING_RATIO = 8
_MAX_RANGES = 16
# A bitmap stores one bit per key. Keys that differ only in these low-order bits share a bitmask.
_BIT_INDEX_WIDTH = 6
_KEYS_PER_MASK = 1 << _BIT_INDEX_WIDTH

JoinKey = tuple[str, ...]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def materialize_together(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several tables in one job so that shared stages run only once.

    Partitioning the output by table would force every task to sort rows with the combined schema.
    Each table's rows are already clustered, so its scan skips the rest using Parquet statistics.
    If the output is large, each table reads only its own files. Input splits are then sized for
    that table instead of the whole output, which would concentrate its rows in a few tasks.
    """
    combined_df = union_by_name(
        df.selectExpr("*", f"'{name}' AS part") for name, df in tables.items()
    )
    spark = combined_df.sparkSession
    scratch_path = new_scratch_path(spark)
    combined_df.write.parquet(scratch_path)
    stored_df = spark.read.schema(combined_df.schema).parquet(scratch_path)
    file_index_df = stored_df.select("part", "_metadata.file_name").distinct()
    file_index = [] if is_small(stored_df) else sorted(file_index_df.collect())

    def read_table(name: str) -> DataFrame:
        df = stored_df.select(*tables[name].columns, "part")
        if paths := [
            f"{scratch_path}/{file}"
            for table_name, file in file_index
            if table_name == name
        ]:
            df = spark.read.schema(df.schema).parquet(*paths)
        return df.filter(f"part = '{name}'").drop("part")

    return {name: read_table(name) for name in tables}


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_small(rows: DataFrame, parts: int = 1) -> bool:
    """Whether the rows, or each of their equal parts, fit `spark.sql.autoBroadcastJoinThreshold`.

    The size is the planner's, which starts from the bytes in storage and gives filters no credit.
    """
    threshold_bytes = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold_bytes * parts


def materialize_if_large(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is known to be small."""
    return rows if is_small(rows) else materialize(rows, partition_by)


def prune_by_key_ranges(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to a few ranges that cover a much smaller set of bigint keys.

    The predicates are pushed down to Parquet, which skips non-matching files, row groups and pages.
    """
    if is_small(table) or _MIN_PRUNING_RATIO * _estimate_size_bytes(
        keys
    ) > _estimate_size_bytes(table):
        return table
    for column in [column for column, dtype in keys.dtypes if dtype == "bigint"]:
        predicates = [
            f"{column} >= {low}L AND {column} <= {high}L"
            for low, high in _compute_key_ranges(keys, column)
        ]
        table = table.filter(" OR ".join(predicates) or "false")
    return table


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large table for a join using range pruning and a broadcast semi join.

    The semi join is skipped if the keys are too large to broadcast. A small table is returned as is.
    """
    if is_small(table) or not is_small(keys):
        return prune_by_key_ranges(table, keys)
    return prune_by_key_ranges(table, keys).join(
        broadcast(keys.distinct()), keys.columns, "left_semi"
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str,
    salt_columns: Sequence[str],
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key: `inner`, `left`, `left_semi` or `left_anti`.

    A small lookup table is broadcast. If there are few join keys, a large one is prefiltered and
    then broadcast if its materialized size allows. Otherwise both sides are shuffled, and hot keys
    are salted to distribute their rows across tasks.

    Args:
        salt_columns: columns that distinguish rows with the same join key. The salt is their
            hash, so it is deterministic across task retries.
        keys_of: a superset of `rows` that is cheaper to scan for join keys.
    """
    key = (on,) if isinstance(on, str) else tuple(on)
    return lookup_joins(rows, {key: lookup_df}, how, salt_columns, keys_of)


def lookup_joins(
    rows: DataFrame,
    lookups: Mapping[JoinKey, DataFrame],
    how: str,
    salt_columns: Sequence[str],
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Apply a `lookup_join` per join key, detecting all hot keys in at most one pass."""
    source_df = rows if keys_of is None else keys_of
    get_salt_counts = cache(lambda: _salts_per_key(source_df, list(lookups)))
    for key, lookup_df in lookups.items():
        rows = _salted_join(
            rows, lookup_df, source_df.select(*key), how, salt_columns, get_salt_counts
        )
    return rows


def membership_joins(
    rows: DataFrame,
    key_sets: Mapping[JoinKey, DataFrame],
    how: str,
    salt_columns: Sequence[str],
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Filter rows by sets of integer keys, like `lookup_joins` with `left_semi` or `left_anti`.

    A key set that is too large to broadcast may fit as a bitmap, which avoids shuffling `rows`.
    """
    source_df = rows if keys_of is None else keys_of
    fallback_lookups = {}
    for key, keys in key_sets.items():
        probe_keys = source_df.select(*key)
        both_large = not is_small(keys) and not is_small(probe_keys)
        if (
            both_large
            and _should_pack_keys(keys)
            and is_small(
                bitmap_df := pack_key_bitmap(prune_by_key_ranges(keys, probe_keys))
            )
        ):
            rows = bitmap_join(rows, bitmap_df, how)
        else:
            fallback_lookups[key] = keys
    return lookup_joins(rows, fallback_lookups, how, salt_columns, source_df)


def pack_key_bitmap(keys: DataFrame) -> DataFrame:
    """Materialize keys as a bitmap, with one bitmask per block of 64 consecutive values.

    The last key column must be an integer. The encoding is lossless for any values, and denser
    keys produce a smaller bitmap.
    """
    return materialize(_aggregate_bitmasks(keys, "bit_or(key_bit)"))


def pack_duplicate_key_bitmap(keys: DataFrame) -> DataFrame | None:
    """Return a bitmap containing every duplicate key, or None if it is too large to broadcast.

    Keys with an even count are detected by parity. If pairs do not account for a bitmask's row
    count, some key occurs three or more times. All keys in that bitmask are then included, so the
    result may contain false positives.
    """
    if not _should_pack_keys(keys):
        return None
    present_bits = "bit_or(key_bit)"
    even_count_bits = "bit_or(key_bit) ^ bit_xor(key_bit)"
    at_most_twice = (
        f"count(*) = bit_count({present_bits}) + bit_count({even_count_bits})"
    )
    bitmap_df = _aggregate_bitmasks(
        keys, f"if({at_most_twice}, {even_count_bits}, {present_bits})"
    )
    duplicates_df = materialize(bitmap_df.filter("packed_mask != 0"))
    return duplicates_df if is_small(duplicates_df) else None


def bitmap_join(rows: DataFrame, bitmap_df: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) rows whose key is in a `pack_key_bitmap` result."""
    block_exprs, bit_index = _bitmask_position_sql(
        [column.removeprefix("packed_") for column in bitmap_df.columns[:-1]]
    )
    same_block = " AND ".join(
        f"{expr} = packed_{column}" for column, expr in block_exprs.items()
    )
    is_member = F.expr(f"{same_block} AND getbit(packed_mask, {bit_index}) = 1")
    return rows.join(
        broadcast(bitmap_df) if is_small(bitmap_df) else bitmap_df, is_member, how
    )


def _should_pack_keys(keys: DataFrame) -> bool:
    """Estimate whether the keys' bitmap can be broadcast, using an approximate bitmask count."""
    if not is_small(keys, parts=_KEYS_PER_MASK):
        return False
    block_hash = (
        f"xxhash64({', '.join(_bitmask_position_sql(keys.columns)[0].values())})"
    )
    n_keys, n_masks = keys.selectExpr(
        "count(*)", f"approx_count_distinct({block_hash})"
    ).first()
    return is_small(keys, parts=n_keys // max(1, n_masks))


def _aggregate_bitmasks(keys: DataFrame, mask_sql: str) -> DataFrame:
    """Return one row per block of consecutive keys, aggregating `key_bit` with `mask_sql`."""
    block_exprs, bit_index = _bitmask_position_sql(keys.columns)
    bits_df = keys.selectExpr("*", f"shiftleft(1L, {bit_index}) AS key_bit")
    grouped = bits_df.groupBy(
        *(F.expr(f"{expr} AS packed_{column}") for column, expr in block_exprs.items())
    )
    return grouped.agg(F.expr(f"{mask_sql} AS packed_mask"))


def _bitmask_position_sql(key: Sequence[str]) -> tuple[dict[str, str], str]:
    """Return SQL for a key's bitmap block (one expression per column) and its bit index."""
    *leading, last = key
    block_exprs = {column: column for column in leading} | {
        last: f"shiftright({last}, {_BIT_INDEX_WIDTH})"
    }
    return block_exprs, f"int({last} & {_KEYS_PER_MASK - 1})"


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: DataFrame,
    how: str,
    salt_columns: Sequence[str],
    get_salt_counts: Callable[[], Mapping[JoinKey, str]],
) -> DataFrame:
    on = keys.columns
    if not is_small(lookup_df):
        lookup_df = (
            materialize(prefilter_by_keys(lookup_df, keys))
            if is_small(keys)
            else prune_by_key_ranges(lookup_df, keys)
        )
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), on, how)

    salt_count_sql = get_salt_counts()[tuple(on)]
    salt_sql = f"coalesce(pmod(hash({', '.join(salt_columns)}), {salt_count_sql}), 0)"
    salted_df = rows.selectExpr("*", f"{salt_sql} AS salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_sql} - 1)) AS salt"
    )
    if is_small(lookup_df, parts=get_shuffle_partitions(rows)):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid a sort.
        replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def _salts_per_key(rows: DataFrame, keys: Sequence[JoinKey]) -> dict[JoinKey, str]:
    """Return SQL for each join key's salt count: proportional to frequency for hot values, else 1.

    A join key has at most 1 / HOT_KEY_FRACTION hot values, found with a top-k sketch that is
    merged across tasks.
    """
    # Cast both sides to the same type so that equal int and bigint keys get the same hash.
    casts = {column: f"CAST({column} AS {dtype})" for column, dtype in rows.dtypes}
    key_hashes = [
        f"xxhash64({', '.join(casts[column] for column in key)})" for key in keys
    ]
    sketches = [
        f"approx_top_k({key_hash}, {int(1 / HOT_KEY_FRACTION)})"
        for key_hash in key_hashes
    ]
    n_rows, *top_k_per_key = rows.selectExpr("count(*)", *sketches).first()
    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(rows)

    def build_salt_count_sql(key_hash: str, top_k: Sequence[tuple[int, int]]) -> str:
        hot_key_salts = {
            f"{value}L": math.ceil(total_salts * count / n_rows)
            for value, count in top_k
            if count > max(1, HOT_KEY_FRACTION * n_rows)
        }
        if not hot_key_salts:
            return "1"
        map_entries = ", ".join(
            f"{value}, {n_salts}" for value, n_salts in hot_key_salts.items()
        )
        return f"if({key_hash} IN ({', '.join(hot_key_salts)}), map({map_entries})[{key_hash}], 1)"

    return dict(zip(keys, map(build_salt_count_sql, key_hashes, top_k_per_key)))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _compute_key_ranges(keys: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return a few inclusive ranges that cover a column's values, split at the largest gaps.

    Values are first bucketed on a log scale, which yields fewer than 130,000 buckets.
    """
    bucket = F.expr(f"floor(signum({column}) * 1024 * log2(abs(double({column})) + 1))")
    bounds = (
        keys.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    bounds = sorted((low, high) for _, low, high in bounds)
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_indices = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(bounds)})
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_indices)
    ]
