"""Data quality reports on records skipped or repaired during a load.

The raw `exports` and the `tables` loaded from them are both keyed by table name. A `parents`
argument only needs the key columns of the parent tables. `checked_records` holds the output of
`integrity.check_foreign_keys` for each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from threadmill.functions.repairs import repair_conditions
from threadmill.operators.integrity import Tables, flag_missing_parents, repair_records
from threadmill.operators.joins import (
    is_small,
    lookup_join,
    materialize_together,
    union_by_name,
)
from threadmill.schema import (
    ARRIVAL_ORDER,
    FORUM_TABLES,
    POSTS,
    PROVENANCE_TYPES,
    USERS,
    TableSpec,
    get_parent_tables,
)


def reconcile_record_counts(
    checked_records: Tables, inserted_rows: Tables
) -> DataFrame:
    """Count the records read, skipped as orphans or duplicates, and loaded for each table."""
    read_counts = [
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_read",
            "count_if(size(missing_parents) > 0) AS n_orphans",
        )
        for name, df in checked_records.items()
    ]
    loaded_counts = [
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS n_loaded")
        for name, df in inserted_rows.items()
    ]
    return (
        union_by_name(read_counts + loaded_counts)
        .groupBy("table_name")
        .agg(
            expr("sum(n_read) AS n_read"),
            expr("sum(n_orphans) AS n_orphans"),
            expr("sum(n_read) - sum(n_orphans) - sum(n_loaded) AS n_repeats"),
            expr("sum(n_loaded) AS n_loaded"),
        )
    )


def get_skipped_records(
    exports: Tables, checked_records: Tables, tables: Tables
) -> DataFrame:
    """Return every record that was not loaded, with the reason and its raw values as JSON."""
    reason_expr = f"""CASE WHEN array_contains(missing_parents, '{POSTS.name}') THEN 'missing_post'
                      WHEN array_contains(missing_parents, '{USERS.name}') THEN 'missing_user'
                      ELSE 'repeated_key' END"""

    def find_skipped_ids(spec: TableSpec) -> DataFrame:
        ids_df = checked_records[spec.name].select(
            spec.key, *ARRIVAL_ORDER, "missing_parents"
        )
        return _join_to_loaded(ids_df, spec, tables, "left_anti")

    # Find skipped records by id first. A small result is broadcast to avoid shuffling raw text.
    skipped_ids = materialize_together(
        {name: find_skipped_ids(FORUM_TABLES[name]) for name in exports}
    )

    def build_skip_report(spec: TableSpec) -> DataFrame:
        reasons_df = skipped_ids[spec.name].selectExpr(
            *ARRIVAL_ORDER, f"{spec.key} AS row_id", f"{reason_expr} AS reason"
        )
        if is_small(skipped_ids[spec.name]):
            reasons_df = broadcast(reasons_df)
        return (
            exports[spec.name]
            .join(reasons_df, list(ARRIVAL_ORDER))
            .selectExpr(
                f"'{spec.name}' AS table_name",
                *PROVENANCE_TYPES,
                "row_id",
                "reason",
                f"to_json({_raw_struct_sql(spec)}, map('ignoreNullFields', 'false')) AS raw_values",
            )
        )

    return union_by_name(build_skip_report(FORUM_TABLES[name]) for name in exports)


def count_repairs(exports: Tables, tables: Tables) -> DataFrame:
    """Count repaired values in the loaded records, per column and repair kind."""

    def find_repairs(spec: TableSpec) -> DataFrame:
        checks = [
            (field.name, kind, condition)
            for field in spec.fields
            for kind, condition in repair_conditions(field).items()
        ]
        # Few records need repair, so join only those to the loaded table, with one bitmask each.
        mask_expr = " + ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, (*_, condition) in enumerate(checks)
        )
        bit_mapping_sql = ", ".join(
            f"('{column}', '{kind}', {bit})"
            for bit, (column, kind, _) in enumerate(checks)
        )
        repaired_df = repair_records(
            exports[spec.name], spec, f"{mask_expr} AS needed"
        ).filter("needed > 0")
        return (
            _join_to_loaded(repaired_df, spec, tables, "left_semi")
            .selectExpr(
                "needed",
                f"inline(array({bit_mapping_sql})) AS (column_name, repair_kind, bit)",
            )
            .filter("getbit(needed, bit) = 1")
            .selectExpr(f"'{spec.name}' AS table_name", "column_name", "repair_kind")
        )

    repairs_df = union_by_name(find_repairs(FORUM_TABLES[name]) for name in exports)
    return repairs_df.groupBy(repairs_df.columns).agg(count("*").alias("n_values"))


def audit_foreign_keys(exports: Tables, parents: Tables) -> DataFrame:
    """Count, per foreign key, the raw records whose parent was never exported or was skipped."""
    foreign_keys = [
        (name, column, parent)
        for name in exports
        for parent, column in FORUM_TABLES[name].parents.items()
    ]
    group_columns = ["child_table", "child_column", "parent_table"]
    repaired_exports = {
        name: repair_records(raw_df, FORUM_TABLES[name])
        for name, raw_df in exports.items()
    }

    references_df = union_by_name(
        repaired_exports[name]
        .selectExpr(f"'{name}'", f"'{column}'", f"'{parent}'", column)
        .toDF(*group_columns, "id")
        for name, column, parent in foreign_keys
    )
    parent_keys_df = union_by_name(
        source[parent].selectExpr(
            f"'{parent}' AS parent_table",
            f"{FORUM_TABLES[parent].key} AS id",
            f"{is_loaded} AS loaded",
        )
        for parent in get_parent_tables(exports)
        for source, is_loaded in ((repaired_exports, False), (parents, True))
    )
    checked_df = (
        references_df.groupBy(*group_columns, "id")
        .agg(count("*").alias("n"))
        .join(
            parent_keys_df.groupBy("parent_table", "id").agg(
                F.max("loaded").alias("loaded")
            ),
            ["parent_table", "id"],
            "left",
        )
    )
    foreign_keys_df = references_df.sparkSession.sql(
        f"VALUES {', '.join(map(str, foreign_keys))}"
    ).toDF(*group_columns)
    return (
        union_by_name(
            [checked_df, foreign_keys_df.selectExpr("*", "0L AS n", "true AS loaded")]
        )
        .groupBy(*group_columns)
        .agg(
            expr("sum(n) AS n_records"),
            expr("sum(if(loaded IS NULL, n, 0)) AS n_absent"),
            expr("sum(if(NOT loaded, n, 0)) AS n_unloaded"),
            expr("count_if(loaded IS NOT TRUE) AS n_bad_keys"),
        )
    )


def report_duplicate_keys(exports: Tables, parents: Tables) -> DataFrame:
    """Report each duplicate key with its record count, version count and the record that was loaded.

    Versions are compared by a SHA-256 digest of the whole record, so no text is shuffled.
    """

    def find_duplicate_keys(spec: TableSpec) -> DataFrame:
        counts_df = repair_records(exports[spec.name], spec).groupBy(spec.key).count()
        return counts_df.filter("count > 1").select(spec.key)

    duplicate_keys = materialize_together(
        {name: find_duplicate_keys(FORUM_TABLES[name]) for name in exports}
    )

    def hash_duplicates(spec: TableSpec) -> DataFrame:
        digest_expr = f"unhex(sha2(to_json({_raw_struct_sql(spec)}), 256)) AS digest"
        df = repair_records(exports[spec.name], spec, digest_expr).select(
            *spec.id_columns, *ARRIVAL_ORDER, "digest"
        )
        return lookup_join(
            df, duplicate_keys[spec.name], spec.key, "left_semi", ARRIVAL_ORDER
        )

    duplicates = materialize_together(
        {name: hash_duplicates(FORUM_TABLES[name]) for name in exports}
    )

    def flag_loadable_records(spec: TableSpec) -> DataFrame:
        return flag_missing_parents(duplicates[spec.name], spec, parents).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_id",
            "digest",
            "seq_no",
            "if(size(missing_parents) = 0, seq_no, NULL) AS loadable_seq_no",
        )

    versions_df = (
        union_by_name(flag_loadable_records(FORUM_TABLES[name]) for name in exports)
        .groupBy("table_name", "row_id", "digest")
        .agg(
            count("*").alias("n_records"),
            F.min("seq_no").alias("seq_no"),
            F.min("loadable_seq_no").alias("loadable_seq_no"),
        )
    )
    return versions_df.groupBy("table_name", "row_id").agg(
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_versions"),
        F.min("seq_no").alias("first_seq_no"),
        F.min("loadable_seq_no").alias("loaded_seq_no"),
    )


def _join_to_loaded(
    df: DataFrame, spec: TableSpec, tables: Tables, how: str
) -> DataFrame:
    """Join repaired records to their loaded rows on primary key and arrival order."""
    join_keys = [spec.key, *ARRIVAL_ORDER]
    return df.join(tables[spec.name].select(join_keys), join_keys, how)


def _raw_struct_sql(spec: TableSpec) -> str:
    return f"struct({', '.join(spec.columns)})"
