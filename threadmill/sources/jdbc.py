"""Read and write tables in an external SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import digits

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StringType

SETTINGS_PREFIX = "spark.threadmill.jdbc."

_EMBEDDED_URL = "jdbc:derby:memory:threadmill;create=true"
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcDatabase:
    """An external database. `properties` holds the credentials and any other JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> JdbcDatabase:
        """The database named by the settings `spark.threadmill.jdbc.url`, `.user` and so on.

        A local session without them gets the in-memory Derby that ships with Spark, which only
        its own process can see.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        is_local = spark.sparkContext.master.partition("[")[0] == "local"
        if "url" not in settings and not is_local:
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        url = settings.pop("url", _EMBEDDED_URL)
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections)

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's data and schema using parallel connections.

        Column names must be preserved exactly; raises `ValueError` if the database truncates one.
        A task lost just after committing is retried and duplicates its rows, so the stored row
        count is validated and the write is retried on a mismatch.
        """
        spark = df.sparkSession
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer = df.repartition(self.connections).write
            writer.jdbc(self.url, name, "overwrite", dict(self.properties))
            if missing_columns := set(df.columns) - set(
                self.read_table(spark, name).columns
            ):
                raise ValueError(
                    f"The database does not keep the column name {min(missing_columns)!r}"
                )
            if self._select(spark, "COUNT(*) AS n", name)[0] == expected_count:
                return
        raise RuntimeError(
            f"{name} does not hold the {expected_count} rows that were written to it"
        )

    def read_table(
        self, spark: SparkSession, name: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table, in parallel if a partition column is given as `split_by`.

        An integer column is partitioned into equal ranges. A string column is partitioned by its
        trailing digit, which suits labels that end in an ID.
        """
        options = {"url": self.url, "table": name, "properties": dict(self.properties)}
        unpartitioned_df = spark.read.jdbc(**options)
        if split_by is None:
            return unpartitioned_df
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column = dialect.quoteIdentifier(split_by)
        if isinstance(unpartitioned_df.schema[split_by].dataType, StringType):
            digit_predicates = [f"{column} LIKE '%{digit}'" for digit in digits]
            predicates = [
                *digit_predicates,
                f"{column} IS NULL OR NOT ({' OR '.join(digit_predicates)})",
            ]
            return spark.read.jdbc(predicates=predicates, **options).coalesce(
                self.connections
            )
        lower_bound, upper_bound = self._select(
            spark, f"MIN({column}) AS low, MAX({column}) AS high", name
        )
        bounds = {"lowerBound": lower_bound or 0, "upperBound": upper_bound or 0}
        return spark.read.jdbc(
            column=split_by, numPartitions=self.connections, **bounds, **options
        )

    def _select(self, spark: SparkSession, aggregates: str, name: str) -> Row:
        query = f"(SELECT {aggregates} FROM {name}) selected"
        return spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        ).first()
