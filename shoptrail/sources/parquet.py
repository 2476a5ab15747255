"""Read the shop's tables from `<name>.parquet` files or folders under one data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.sources import files

# Maximum input bytes per core in a micro-batch. Remaining files are deferred to later batches.
STREAM_BYTES_PER_CORE = 512 * 1024 * 1024


@dataclass(frozen=True)
class ParquetTables:
    """Batch and streaming reader for Parquet tables with declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, skipping schema inference."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def read_checked(self, name: str) -> DataFrame:
        """Read a table and validate its stored schema against the declared one."""
        df = self.spark.read.parquet(self.path(name))
        return schemas.enforce_schema(df, schemas.TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table's files in place as a stream, including files that are added later."""
        max_batch_bytes = (
            STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        if files.is_folder(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        # The file stream source only accepts folders and globs, so match a single file with a glob.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
