"""A Spark catalog database for forum tables and their derived datasets."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.literals import string
from threadmill.runtime import (
    register_scope_cleanup,
    run_concurrently,
    qualify_path,
    list_folder,
    new_scratch_path,
)
from threadmill.schema import FORUM_TABLES
from threadmill.sources.keyed_table import KeyedTable, TableSchema
from threadmill.sources.layouts import TABLE_SCHEMAS


class Database:
    """A catalog database called `name`, stored under the path or URI `location`.

    The database is created if it does not exist. Keyed tables store incrementally updated data;
    derived tables that are rebuilt on every run are plain Parquet tables.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        _validate_name(name)
        self.spark = spark
        self.name = name
        self.location = qualify_path(spark, location)
        self._tables: dict[str, KeyedTable] = {}
        self._opening = Lock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {string(self.location)}"
        )
        catalog_location = unquote(spark.catalog.getDatabase(name).locationUri)
        if qualify_path(spark, catalog_location) != self.location:
            raise ValueError(
                f"The catalog already has a database {name}, at {catalog_location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create an empty temporary database, dropped when the enclosing `scratch_scope` exits."""
        db = cls(spark, f"threadmill_{uuid.uuid4().hex}", new_scratch_path(spark))
        register_scope_cleanup(
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {db.name} CASCADE")
        )
        return db

    def path(self, name: str) -> str:
        """Return the storage path of a table or other output."""
        return f"{self.location}/{name}"

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.name}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(name))

    def table(self, name: str, schema: TableSchema | None = None) -> KeyedTable:
        """Open a keyed table, creating it if it does not exist. Existing data is unchanged.

        `schema` is required only for tables that are not listed in `TABLE_SCHEMAS`.
        """
        with self._opening:
            if name not in self._tables:
                self._tables[name] = KeyedTable(
                    self.spark,
                    self.qualified(name),
                    self.path(name),
                    schema or TABLE_SCHEMAS[name],
                )
            return self._tables[name]

    def compact(self, purge: bool = False) -> list[str]:
        """Compact every keyed table in storage and return the paths of obsolete folders."""
        table_names = [
            name
            for name in list_folder(self.spark, self.location)
            if name in TABLE_SCHEMAS
        ]
        obsolete_by_table = run_concurrently(
            self.spark, lambda name: self.table(name).compact(purge), table_names
        )
        return [folder for folders in obsolete_by_table.values() for folder in folders]

    def detach(self) -> None:
        """Drop the open keyed tables from the catalog, keeping their files for later recovery."""
        while self._tables:
            self._tables.popitem()[1].detach()

    def forum(self, names: Iterable[str] = FORUM_TABLES) -> dict[str, DataFrame]:
        """Return the current rows of the named forum tables, creating any missing tables."""
        return {name: self.table(name).read() for name in names}

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table's data and schema, and return the stored table."""
        _validate_name(name)
        if name in TABLE_SCHEMAS or name in self._tables:
            raise ValueError(f"{name} is a keyed table, and cannot be overwritten")
        df.write.saveAsTable(
            self.qualified(name), "parquet", "overwrite", path=self.path(name)
        )
        return self.read(name)

    def product(self, name: str) -> DataFrame:
        """Read a derived table, registering it from existing files if it is not in the catalog."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            if not list_folder(self.spark, self.path(name)):
                raise FileNotFoundError(f"There is no stored {name} in {self.location}")
            self.spark.catalog.createTable(
                self.qualified(name), self.path(name), "parquet"
            )
        return self.read(name)

    def define_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.read(name)


def _validate_name(name: str) -> None:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"A name may hold only letters, digits and '_': {name!r}")
