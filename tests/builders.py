"""Helpers for building small test exports."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from threadmill.schema import EXPORT_SCHEMAS, FORUM_TABLES
from threadmill.sources.database import Database

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def records(columns, *rows, first_seq_no=1, **defaults):
    """Build raw records in file order from a subset of columns. Omitted columns are null."""
    return [
        {
            "seq_no": seq_no,
            "delivery_no": 1,
            **defaults,
            **dict(zip(columns.split(), row)),
        }
        for seq_no, row in enumerate(rows, first_seq_no)
    ]


def arrow_table(name, rows):
    fields = (field.split() for field in EXPORT_SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(rows, schema)


def create_export_df(spark, name, rows):
    df = spark.createDataFrame(arrow_table(name, rows), EXPORT_SCHEMAS[name])
    return df.selectExpr("*", "0L AS file_no") if name in FORUM_TABLES else df


def create_export_dfs(spark, tables):
    return {name: create_export_df(spark, name, rows) for name, rows in tables.items()}


def write_exports(export_dir, tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), export_dir / f"{name}.parquet")
    return str(export_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def open_database(spark, location):
    """Open a database as a new application would, with no catalog entries for its files."""
    return Database(spark, f"test_{uuid.uuid4().hex}", location)


def small_forum():
    """Build a six-user forum with duplicate keys and orphan records.

    Post 12 appears as an orphan before its valid record.
    """
    return {
        "user_info": records(
            "user_id reputation",
            *[(1, 200), (2, 180), (3, 111), (4, 110), (5, 181), (1, 999), (6, None)],
        ),
        "posts": records(
            "post_id owner_user_id",
            (10, 1),
            (11, 1),
            (12, 99),
            (12, 2),
            (13, 4),
            (10, 3),
        ),
        "badges": records("badge_id user_id", (200, 1), (201, 1), (202, 3), (203, 99)),
        "post_comments": records(
            "comment_id post_id user_id",
            *[(100, 10, 2), (101, 12, 1), (102, 77, 1), (103, 13, 3), (104, 10, 99)],
        ),
        "post_history": records(
            "history_id post_id user_id", (300, 10, 1), (301, 12, 2), (302, 12, 1)
        ),
        "votes": records(
            "vote_id post_id user_id",
            *[(400, 10, 2), (401, 10, None), (402, 12, 99), (403, 77, 1), (404, 12, 1)],
        ),
    }


SMALL_FORUM_KEYS = {
    "user_info": [1, 2, 3, 4, 5, 6],
    "posts": [10, 11, 12, 13],
    "badges": [200, 201, 202],
    "post_comments": [100, 101, 103],
    "post_history": [300, 301, 302],
    "votes": [400, 401, 402, 404],
}
SMALL_FORUM_MATRIX = [
    (1, 200, 2, 1, 2, 2, 1),
    (2, 180, 1, 1, 0, 1, 1),
    (3, 111, 0, 1, 1, 0, 0),
    (5, 181, 0, 0, 0, 0, 0),
]
