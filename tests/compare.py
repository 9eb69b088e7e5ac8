"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb

from threadmill.schema import FORUM_TABLES


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def stored_keys(db):
    """Return the sorted primary keys of each forum table."""
    return {
        name: collect_values(df, FORUM_TABLES[name].key)
        for name, df in db.forum().items()
    }


def sort_rows(rows):
    def sort_key(row):
        return [
            (v is not None, round(v, 7) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(query, data_dir):
    """Run a DuckDB query over a directory of Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df, query, data_dir):
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b
