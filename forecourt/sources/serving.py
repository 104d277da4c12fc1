"""Serving stores for dashboard tables, backed by a SQL database or a directory."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.tables import VersionedTable


class ServingStore(Protocol):
    """A set of named tables that a dashboard reads."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``. Readers see either the old or the new rows, even on failure."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table's published rows."""


@dataclass(frozen=True)
class FolderStore:
    """A serving store with one directory per table and a numbered Parquet version for each write."""

    path: str

    def replace(self, table: str, df: DataFrame) -> None:
        VersionedTable(df.sparkSession, f"{self.path}/{table}").write(df)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return VersionedTable(spark, f"{self.path}/{table}").read_newest()


def _copy_in_one_transaction(
    connection: JavaObject, source_table: str, target_table: str
) -> None:
    connection.setAutoCommit(False)
    try:
        with closing(connection.createStatement()) as statement:
            statement.executeUpdate(f"DELETE FROM {target_table}")
            statement.executeUpdate(
                f"INSERT INTO {target_table} SELECT * FROM {source_table}"
            )
        connection.commit()
    finally:
        connection.rollback()
        connection.setAutoCommit(True)


@dataclass(frozen=True)
class JdbcStore:
    """A serving store backed by a database. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    New rows are loaded into a staging table and copied over in one transaction, which preserves views and grants.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)

    def replace(self, table: str, df: DataFrame) -> None:
        spark = df.sparkSession
        staging_table = f"{table}_{uuid4().hex[:12]}"
        properties = {"numPartitions": str(self.max_connections), **self.options}
        # Creating the table also makes Spark load the JDBC driver, which the connection below needs.
        schema_writer = df.limit(0).write
        schema_writer.jdbc(self.url, staging_table, mode="error", properties=properties)
        with closing(self._connect(spark)) as connection, closing(
            connection.createStatement()
        ) as statement:
            try:
                df.write.jdbc(
                    self.url, staging_table, mode="append", properties=properties
                )
                schema_writer.jdbc(
                    self.url, table, mode="ignore", properties=properties
                )
                _copy_in_one_transaction(connection, staging_table, table)
            finally:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.options))


def open_store(location: str, options: Mapping[str, str] | None = None) -> ServingStore:
    """Return a ``JdbcStore`` for a ``jdbc:`` URL, or a ``FolderStore`` for any other location."""
    return (
        JdbcStore(location, options or {})
        if location.startswith("jdbc:")
        else FolderStore(location)
    )
