"""Schemas and keys for all keyed tables in a forum database."""

from __future__ import annotations

from threadmill.schema import (
    ARRIVAL_ORDER,
    COUNT_COLUMNS,
    FORUM_TABLES,
    PROVENANCE_TYPES,
)
from threadmill.sources.keyed_table import TableSchema

ACTIVITY_TOTALS = "activity_totals"
REJECTED_FILES = "refused_files"
REMOVED_ROWS = "removed_rows"
PAIR_RULES = "tag_pair_rules"
STREAM_SCORES = "stream_scores"


def get_pending_table_name(name: str) -> str:
    """Return the name of the table that buffers streamed records until their parent rows arrive."""
    return f"{name}_waiting"


TABLE_SCHEMAS = {
    **{
        name: TableSchema(spec.stored_types | PROVENANCE_TYPES, [spec.key])
        for name, spec in FORUM_TABLES.items()
    },
    **{
        get_pending_table_name(name): TableSchema(
            spec.raw_types | PROVENANCE_TYPES, ARRIVAL_ORDER
        )
        for name, spec in FORUM_TABLES.items()
        if spec.parents
    },
    ACTIVITY_TOTALS: TableSchema(
        {"user_id": "bigint", "reputation": "int"}
        | dict.fromkeys(COUNT_COLUMNS, "bigint"),
        key=["user_id"],
    ),
    REJECTED_FILES: TableSchema(
        {
            "file_no": "bigint",
            "feed": "string",
            "n_records": "bigint",
            "n_bad_records": "bigint",
            "accepted": "boolean",
            "first_bad_record": "bigint",
            "first_bad_field": "int",
        },
        key=["file_no"],
    ),
    REMOVED_ROWS: TableSchema(
        {
            "table_name": "string",
            "row_id": "bigint",
            "user_id": "bigint",
            "post_id": "bigint",
            "post_owner_id": "bigint",
            "first_requested_at": "timestamp_ntz",
        },
        key=["table_name", "row_id"],
    ),
    PAIR_RULES: TableSchema(
        {
            "antecedent": "string",
            "consequent": "string",
            "support_count": "bigint",
            "confidence": "double",
            "lift": "double",
        },
        key=["antecedent", "consequent"],
    ),
    # Scores are append-only, so a probe submitted twice produces two rows.
    STREAM_SCORES: TableSchema(
        {
            "probe_id": "bigint",
            "leaf_id": "string",
            "p1": "double",
            "prediction": "int",
        },
        key=["probe_id"],
    ),
}
