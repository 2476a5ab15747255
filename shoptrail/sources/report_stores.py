"""The interface for publishing reports, and a default temporary store."""

import logging
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import runs_in_one_process
from shoptrail.sources.jdbc import JdbcDatabase
from shoptrail.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class ReportStore(Protocol):
    """A sink for report tables, implemented by `JdbcDatabase` and `Warehouse`."""

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Drop and recreate the table from `df`, and return the stored table."""

    def refill(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's rows, preserving its definition, and return the stored table."""


def create_temp_store(spark: SparkSession) -> ReportStore:
    """Create an empty report store for callers that do not provide one.

    Local mode uses an embedded database. Executors in other processes cannot access it, so clusters
    use catalog tables in the shared folder instead.
    """
    if runs_in_one_process(spark):
        _log.warning(
            "no store given; publishing to a database that only this process sees"
        )
        return JdbcDatabase.embedded(spark)
    warehouse = Warehouse.open(spark)
    _log.warning(
        "no store given; publishing to the catalog database %s", warehouse.database
    )
    return warehouse
