"""Managed tables in a single Spark catalog database."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import overridden
from shoptrail.sources import files
from shoptrail.sources.scratch import get_shared_folder, make_unique_name

_log = logging.getLogger(__name__)


def quote_identifier(name: str) -> str:
    """Escape a SQL identifier and wrap it in backticks."""
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Warehouse:
    """A catalog database, backed by the Hive metastore when Hive support is enabled."""

    spark: SparkSession
    database: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: str | None = None,
        location: str | None = None,
    ) -> "Warehouse":
        """Open a database, creating it if it does not exist.

        If `database` is omitted, a unique name is generated and `location` defaults to a path in
        the shared folder.
        """
        if database is None:
            database = make_unique_name("shop")
            location = location or f"{get_shared_folder(spark)}/{database}"
        location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{location_clause}"
        )
        return cls(spark, database)

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table or view exists in the database."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet data as an external table. Spark does not manage the files."""
        self.spark.catalog.createTable(
            self.qualified(table), path=path, source="parquet"
        )

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view from a SQL query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def read(self, table: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.qualified(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table from `df`, and return the saved table."""
        self._retire_forgotten(table)
        writer = _rebalance_for_write(df, partition_by).write.partitionBy(*partition_by)
        writer.format("parquet").mode("overwrite").saveAsTable(self.qualified(table))
        return self.read(table).select(*df.columns)

    def refill(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data but keep its definition, matching columns by name."""
        if not self.has(table):
            return self.replace(table, df)
        self._overwrite(table, df, "static")
        return self.read(table).select(*df.columns)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._overwrite(table, _rebalance_for_write(df, partition_by), "dynamic")

    def drop_days(self, table: str, partition_col: str, days: Iterable[date]) -> None:
        """Drop the partitions for `days` from a date-partitioned table."""
        partitions = ", ".join(
            f"PARTITION ({quote_identifier(partition_col)} = '{day}')" for day in days
        )
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {partitions}"
            )

    def _retire_forgotten(self, table: str) -> None:
        """Move aside an orphaned table folder, as left by a session without a metastore."""
        database_path = unquote(
            self.spark.catalog.getDatabase(quote_identifier(self.database)).locationUri
        )
        table_path = f"{database_path.rstrip('/')}/{table.lower()}"
        if files.exists(self.spark, table_path) and not self.has(table):
            _log.warning("retiring %s, which the catalog no longer knows", table_path)
            files.retire_folder(self.spark, table_path)

    def _overwrite(self, table: str, df: DataFrame, mode: str) -> None:
        aligned_df = df.select(*self.read(table).columns)
        with overridden(self.spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
            aligned_df.write.insertInto(self.qualified(table), overwrite=True)


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by partition to avoid small files, splitting skewed partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df
