"""Read and write report tables in a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.scratch import make_unique_name


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database that executors write to using batched inserts.

    `options` are Spark's JDBC options, such as `user` and `password`. At most `connections`
    tasks write concurrently, and each commits its partition in a single transaction.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1_000
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> "JdbcDatabase":
        """Return an in-memory Derby database with an empty schema, visible only to this JVM."""
        # Derby gives each user a separate schema. Predicate pushdown is disabled because Derby
        # cannot compare CLOB columns.
        options = {"user": make_unique_name("run"), "pushDownPredicate": "false"}
        return cls(spark, "jdbc:derby:memory:shoptrail;create=true", options)

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.jdbc(self.url, table, properties=dict(self.options))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Drop and recreate the table from `df`, and return the stored table."""
        return self._overwrite(table, df, truncate=False)

    def refill(self, table: str, df: DataFrame) -> DataFrame:
        """Truncate the table and insert `df` by column name, preserving types, indexes and grants.

        Creates the table if it does not exist. Returns the stored table.
        """
        return self._overwrite(table, df, truncate=True)

    def _overwrite(self, table: str, df: DataFrame, truncate: bool) -> DataFrame:
        writer = df.write.options(
            truncate=truncate, batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, mode="overwrite", properties=dict(self.options))
        return self.read(table).select(*df.columns)
