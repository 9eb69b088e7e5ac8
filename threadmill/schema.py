"""Forum table definitions (fields, primary keys and foreign keys) and raw export schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum
from itertools import groupby

SHORT_TEXT_LENGTH = 255

# Record provenance columns. Records are ordered by ARRIVAL_ORDER, which is unique within an export.
PROVENANCE_TYPES = {"delivery_no": "int", "file_no": "bigint", "seq_no": "bigint"}
ARRIVAL_ORDER = ("file_no", "seq_no")


class FieldKind(Enum):
    """The logical type of a field. Each value is the Spark type used for storage."""

    ID = "bigint"
    INTEGER = "int"
    TEXT = "string"
    TIMESTAMP = "timestamp_ntz"
    DATE = "date"


@dataclass(frozen=True)
class Field:
    """A column of a forum table. For a foreign key, `parent` names the referenced table."""

    name: str
    kind: FieldKind
    optional: bool = False
    max_length: int | None = None
    parent: str | None = None

    @property
    def is_number(self) -> bool:
        return self.kind in (FieldKind.ID, FieldKind.INTEGER)

    @property
    def is_long_text(self) -> bool:
        return self.kind is FieldKind.TEXT and self.max_length is None


@dataclass(frozen=True)
class TableSpec:
    """A forum table's schema. Fields are in export order, and the first is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.kind is FieldKind.ID]

    @property
    def counted_columns(self) -> list[str]:
        """The columns needed to update per-user totals when a row is inserted or deleted."""
        return self.id_columns + [
            column for column in self.columns if column == "reputation"
        ]

    @property
    def has_long_text(self) -> bool:
        return any(field.is_long_text for field in self.fields)

    @property
    def parents(self) -> dict[str, str]:
        """The foreign key column for each parent table."""
        return {field.parent: field.name for field in self.fields if field.parent}

    @property
    def raw_types(self) -> dict[str, str]:
        """The raw column types: integers are parsed and other fields are unvalidated strings."""
        return {
            field.name: "bigint" if field.is_number else "string"
            for field in self.fields
        }

    @property
    def stored_types(self) -> dict[str, str]:
        return {field.name: field.kind.value for field in self.fields}

    def without_long_text(self) -> TableSpec:
        return TableSpec(self.name, tuple(f for f in self.fields if not f.is_long_text))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )


USERS = TableSpec(
    "user_info",
    (
        Field("user_id", FieldKind.ID),
        Field("reputation", FieldKind.INTEGER),
        Field("display_name", FieldKind.TEXT, max_length=SHORT_TEXT_LENGTH),
        Field("age", FieldKind.INTEGER, optional=True),
        Field("creation_date", FieldKind.TIMESTAMP),
        Field("last_access_date", FieldKind.TIMESTAMP),
        Field(
            "website_url", FieldKind.TEXT, optional=True, max_length=SHORT_TEXT_LENGTH
        ),
        Field(
            "user_location", FieldKind.TEXT, optional=True, max_length=SHORT_TEXT_LENGTH
        ),
        Field("about_me", FieldKind.TEXT, optional=True),
    ),
)
POSTS = TableSpec(
    "posts",
    (
        Field("post_id", FieldKind.ID),
        Field("creation_date", FieldKind.TIMESTAMP),
        Field("post_body", FieldKind.TEXT),
        Field("owner_user_id", FieldKind.ID, parent=USERS.name),
        Field("last_activity_date", FieldKind.TIMESTAMP),
    ),
)
BADGES = TableSpec(
    "badges",
    (
        Field("badge_id", FieldKind.ID),
        Field("user_id", FieldKind.ID, parent=USERS.name),
        Field("badge_name", FieldKind.TEXT, max_length=SHORT_TEXT_LENGTH),
        Field("badge_date", FieldKind.TIMESTAMP),
    ),
)
COMMENTS = TableSpec(
    "post_comments",
    (
        Field("comment_id", FieldKind.ID),
        Field("post_id", FieldKind.ID, parent=POSTS.name),
        Field("score", FieldKind.INTEGER),
        Field("creation_date", FieldKind.TIMESTAMP),
        Field("user_id", FieldKind.ID, parent=USERS.name),
    ),
)
HISTORY = TableSpec(
    "post_history",
    (
        Field("history_id", FieldKind.ID),
        Field("history_type", FieldKind.INTEGER),
        Field("post_id", FieldKind.ID, parent=POSTS.name),
        Field("creation_date", FieldKind.TIMESTAMP),
        Field("user_id", FieldKind.ID, parent=USERS.name),
        Field("history_text", FieldKind.TEXT, optional=True),
        Field("history_comment", FieldKind.TEXT, optional=True),
    ),
)
VOTES = TableSpec(
    "votes",
    (
        Field("vote_id", FieldKind.ID),
        Field("post_id", FieldKind.ID, parent=POSTS.name),
        Field("vote_type", FieldKind.INTEGER),
        Field("creation_date", FieldKind.DATE),
        # Votes may be anonymous or come from external users, so `user_id` is not a foreign key.
        Field("user_id", FieldKind.ID, optional=True),
        Field("bounty_amount", FieldKind.INTEGER, optional=True),
    ),
)

FORUM_TABLES = {
    spec.name: spec for spec in (USERS, POSTS, BADGES, COMMENTS, HISTORY, VOTES)
}

COUNT_COLUMNS = (
    "num_posts",
    "num_comments",
    "num_badges",
    "num_histories",
    "num_votes",
)

EXPORT_SCHEMAS = {
    **{
        name: f"seq_no bigint, delivery_no int, {to_ddl(t.raw_types)}"
        for name, t in FORUM_TABLES.items()
    },
    "question_posts": "post_id bigint, title string, tag_list string",
    "tag_names": "seq_no bigint, tag_name string",
    "csv_files": "file_no bigint, feed string, file_bytes binary",
    "probe_users": to_ddl(dict.fromkeys(["probe_id", *COUNT_COLUMNS], "bigint")),
    "delete_requests": (
        "request_id bigint, user_id bigint, post_id bigint, requested_at timestamp_ntz"
    ),
}


def get_parent_tables(names: Iterable[str]) -> list[str]:
    """Return the distinct tables referenced by the given tables' foreign keys."""
    return list(
        dict.fromkeys(parent for name in names for parent in FORUM_TABLES[name].parents)
    )


def group_by_dependency_tier(names: Iterable[str]) -> list[list[str]]:
    """Group tables into dependency tiers, parents first. Tables within a tier are independent."""
    return [
        list(tier)
        for _, tier in groupby(
            sorted(names, key=_dependency_depth), key=_dependency_depth
        )
    ]


def _dependency_depth(name: str) -> int:
    return max(
        (1 + _dependency_depth(parent) for parent in FORUM_TABLES[name].parents),
        default=0,
    )
