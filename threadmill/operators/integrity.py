"""Integrity rules that determine which raw records are loaded into the forum tables.

Order matters. Values are repaired first, so a missing id is treated as 0. Orphans are dropped next,
so they never displace a valid record. Finally, deduplication keeps the earliest record per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from threadmill.functions.repairs import repair_field
from threadmill.operators.joins import (
    JoinKey,
    is_small,
    lookup_joins,
    materialize_if_large,
    membership_joins,
    prefilter_by_keys,
    pack_key_bitmap,
    bitmap_join,
    pack_duplicate_key_bitmap,
)
from threadmill.runtime import materialize
from threadmill.schema import (
    ARRIVAL_ORDER,
    FORUM_TABLES,
    PROVENANCE_TYPES,
    TableSpec,
    get_parent_tables,
    group_by_dependency_tier,
)

Tables = Mapping[str, DataFrame]


def repair_records(raw_df: DataFrame, spec: TableSpec, *extra_exprs: str) -> DataFrame:
    """Coerce raw records to the table's types and length limits without dropping any.

    `extra_exprs` define additional columns, evaluated against the raw values.
    """
    field_exprs = [f"{repair_field(field)} AS {field.name}" for field in spec.fields]
    return raw_df.selectExpr(*field_exprs, *PROVENANCE_TYPES, *extra_exprs)


def drop_orphans(
    df: DataFrame, spec: TableSpec, parents: Tables, keys_of: DataFrame | None = None
) -> DataFrame:
    """Drop rows that reference a missing parent. See `lookup_join` for `keys_of`."""
    return membership_joins(
        df, _select_parent_keys(spec, parents), "left_semi", ARRIVAL_ORDER, keys_of
    )


def flag_missing_parents(df: DataFrame, spec: TableSpec, parents: Tables) -> DataFrame:
    """Add `missing_parents`, listing in field order the parent tables with no matching row."""
    lookups = {
        (column,): keys_df.selectExpr(column, f"true AS found_{column}")
        for (column,), keys_df in _select_parent_keys(spec, parents).items()
    }
    flagged_df = lookup_joins(df, lookups, "left", ARRIVAL_ORDER)
    missing_exprs = [
        f"if(found_{column}, NULL, '{parent}')"
        for parent, column in spec.parents.items()
    ]
    return flagged_df.selectExpr(
        *df.columns,
        f"array_compact(CAST(array({', '.join(missing_exprs)}) AS array<string>)) AS missing_parents",
    )


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first row for each key, ordered by `order_by`.

    Spark also applies the rank limit before the shuffle, so each map task emits a single row even
    for a heavily duplicated key.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(order_by)})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS place")
        .filter("place = 1")
        .drop("place")
    )


def check_foreign_keys(
    raw_df: DataFrame, spec: TableSpec, parents: Tables
) -> DataFrame:
    """Materialize repaired records with `missing_parents`, so foreign keys are checked only once.

    Tables with long text keep only their ids. Tables without parents are not materialized.
    """
    repaired_df = repair_records(raw_df, spec)
    if not spec.parents:
        return flag_missing_parents(repaired_df, spec, parents)
    projected_df = (
        _select_id_columns(repaired_df, spec) if spec.has_long_text else repaired_df
    )
    return materialize(flag_missing_parents(projected_df, spec, parents))


def select_rows_to_load(
    raw_df: DataFrame,
    spec: TableSpec,
    parents: Tables,
    existing_df: DataFrame | None = None,
    displace: bool = False,
    avoid_sort: bool = False,
) -> DataFrame:
    """Return the repaired, deduplicated rows to load, given a table's parents and existing rows.

    Records must be unique by `file_no` and `seq_no`. With `displace`, a record also replaces an
    existing row with the same key and a later arrival order; that row is returned in `old`.
    `avoid_sort` trades extra scans of a large table for a smaller sort. This helps unless the rows
    are sorted afterwards anyway, as they are on write.
    """
    repaired_df = repair_records(raw_df, spec)
    # Each parent that is too large to broadcast costs a shuffle. To keep long text out of those
    # shuffles, select rows using only their ids and join the text back once.
    ids_only = spec.has_long_text and not all(
        map(is_small, _select_parent_keys(spec, parents).values())
    )
    candidates_df = _select_id_columns(repaired_df, spec) if ids_only else repaired_df
    if existing_df is not None and not displace:
        # Existing rows cannot be replaced. Drop their keys first so a rerun shuffles only new keys.
        existing_keys = {(spec.key,): existing_df.select(spec.key)}
        candidates_df = membership_joins(
            candidates_df, existing_keys, "left_anti", ARRIVAL_ORDER
        )
    valid_df = drop_orphans(candidates_df, spec, parents, keys_of=repaired_df)
    if spec.has_long_text and not (ids_only or displace or is_small(repaired_df)):
        return _deduplicate_wide_rows(valid_df, spec.key).select(repaired_df.columns)
    if avoid_sort and not (spec.has_long_text or displace or is_small(repaired_df)):
        return _deduplicate_narrow_rows(valid_df, spec.key, repaired_df).select(
            repaired_df.columns
        )
    return _resolve_key_conflicts(
        repaired_df, valid_df, spec, existing_df if displace else None, displace
    )


def select_checked_rows_to_load(
    raw_df: DataFrame,
    checked_df: DataFrame,
    spec: TableSpec,
    existing_df: DataFrame | None = None,
    displace: bool = False,
) -> DataFrame:
    """Select rows as `select_rows_to_load` does, reusing the output of `check_foreign_keys`."""
    valid_df = checked_df.filter("size(missing_parents) = 0").drop("missing_parents")
    return _resolve_key_conflicts(
        repair_records(raw_df, spec), valid_df, spec, existing_df, displace
    )


def build_clean_tables(exports: Tables, long_text: bool = True) -> dict[str, DataFrame]:
    """Build the tables that a load into an empty database would produce, without writing them.

    Analyses disable `long_text` to omit those columns and avoid joining them back.
    """
    parents = get_loadable_keys(exports)
    specs = (
        FORUM_TABLES
        if long_text
        else {name: spec.without_long_text() for name, spec in FORUM_TABLES.items()}
    )
    return {
        name: select_rows_to_load(exports[name], specs[name], parents, avoid_sort=True)
        for name in exports
    }


def get_loadable_keys(exports: Tables) -> dict[str, DataFrame]:
    """Return the keys that would be loaded for each parent table in the exports.

    Child tables only depend on a key's existence, so duplicate records are not ranked.
    """
    parent_keys: dict[str, DataFrame] = {}
    for tier in group_by_dependency_tier(get_parent_tables(exports)):
        for spec in map(FORUM_TABLES.get, tier):
            keys_df = drop_orphans(
                repair_records(exports[spec.name], spec), spec, parent_keys
            ).select(spec.key)
            parent_keys[spec.name] = materialize_if_large(keys_df.distinct())
    return parent_keys


def join_existing_rows(
    df: DataFrame, existing_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Add `old`, the existing row with the same key or null, to rows that are unique by key.

    `keys_df` must include every key in `df`. Unlike an anti join, this outer join is never pushed
    below the deduplication step, where a hot key would overload a single task.
    """
    old_df = prefilter_by_keys(existing_df, keys_df).selectExpr(
        *keys_df.columns, "struct(*) AS old"
    )
    return df.join(old_df, keys_df.columns, "left")


def _resolve_key_conflicts(
    df: DataFrame,
    valid_df: DataFrame,
    spec: TableSpec,
    existing_df: DataFrame | None,
    displace: bool,
) -> DataFrame:
    """Select the row to load for each key. `valid_df` holds the non-orphan rows, or just their ids."""
    deduped_df = deduplicate_by_key(valid_df, spec.key)
    old_columns = ["old"] if displace else []
    if existing_df is not None:
        old_df = (
            existing_df.select(*spec.counted_columns, *ARRIVAL_ORDER)
            if displace
            else existing_df[[spec.key]]
        )
        new_order, old_order = (
            ", ".join(prefix + column for column in ARRIVAL_ORDER)
            for prefix in ("", "old.")
        )
        load_condition = (
            f"old IS NULL OR ({new_order}) < ({old_order})"
            if displace
            else "old IS NULL"
        )
        deduped_df = join_existing_rows(deduped_df, old_df, df.select(spec.key)).filter(
            load_condition
        )
    if set(valid_df.columns) == set(df.columns):
        return deduped_df.selectExpr(*df.columns, *old_columns)
    selected_df = deduped_df.select(*ARRIVAL_ORDER, *old_columns)
    if not displace and not is_small(df):
        # A bitmap of known size can usually be broadcast, which avoids shuffling the text columns.
        return bitmap_join(df, pack_key_bitmap(selected_df), "left_semi")
    if not displace:
        return df.join(selected_df, list(ARRIVAL_ORDER), "left_semi").selectExpr(
            *df.columns
        )
    # A stream may deliver the same record twice in one batch.
    full_rows_df = df.join(selected_df, list(ARRIVAL_ORDER)).dropDuplicates(
        list(ARRIVAL_ORDER)
    )
    return full_rows_df.selectExpr(*df.columns, *old_columns)


def _deduplicate_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide, repaired rows by key. If few keys are duplicated, shuffle only their rows."""
    duplicate_keys_df = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not is_small(duplicate_keys_df):
        return deduplicate_by_key(df, key)
    unique_df = df.join(broadcast(duplicate_keys_df), key, "left_anti")
    duplicates_df = df.join(broadcast(duplicate_keys_df), key, "left_semi")
    return unique_df.unionByName(deduplicate_by_key(duplicates_df, key))


def _deduplicate_narrow_rows(df: DataFrame, key: str, keys_of: DataFrame) -> DataFrame:
    """Deduplicate a large set of narrow, repaired rows by key, sorting only potential duplicates.

    Counting per key would use as much task memory as the sort, so keys are packed into a bitmap.
    They are read from `keys_of`, a superset of `df` that is cheaper to scan.
    """
    duplicate_bitmap = pack_duplicate_key_bitmap(keys_of.select(key))
    if duplicate_bitmap is None:
        return deduplicate_by_key(df, key)
    unique_df, duplicates_df = (
        bitmap_join(df, duplicate_bitmap, how) for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(deduplicate_by_key(duplicates_df, key))


def _select_id_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(*spec.id_columns, *ARRIVAL_ORDER)


def _select_parent_keys(spec: TableSpec, parents: Tables) -> dict[JoinKey, DataFrame]:
    return {
        (column,): parents[parent].selectExpr(f"{FORUM_TABLES[parent].key} AS {column}")
        for parent, column in spec.parents.items()
    }
