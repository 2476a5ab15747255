"""A plain Parquet table partitioned by day, with idempotent appends and small-file compaction.

Both operations write to a hidden staging folder and then move files into place one at a time. An
interrupted run leaves the staging folder behind, and the next run completes the moves. Files are
never deleted: replaced files are archived under `_retired`.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    format_string,
    pmod,
    regexp_extract,
    substring_index,
    xxhash64,
)

from shoptrail.sources import files
from shoptrail.sources.batch_tables import write_atomically
from shoptrail.sources.scratch import materialize, make_unique_name

_log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class DayTable:
    """A table under `path` whose DDL `schema` ends with the string partition column `day`."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read all rows. Any other Parquet reader gets the same result from `path`."""
        files.make_folder(self.spark, self.path)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, unless this batch is already committed."""
        staging_path = f"{self.path}/_batches/{batch_id}"
        if not files.exists(self.spark, staging_path):
            write_atomically(df.write.partitionBy("day"), self.spark, staging_path)
        self._move_in(staging_path)

    def data_files(self) -> DataFrame:
        """Return a materialized listing of each data file's `day`, `name` and `length`."""
        files.make_folder(self.spark, self.path)
        files_df = (
            self.spark.read.format("binaryFile")
            .load(self.path)
            .select(
                regexp_extract("path", "/day=([^/]+)/[^/]+$", 1).alias("day"),
                substring_index("path", "/", -1).alias("name"),
                "length",
            )
        )
        return materialize(files_df, "data_files")

    def compact(
        self, cutoff_date: date, target_bytes: int = TARGET_FILE_BYTES
    ) -> DataFrame:
        """Compact partitions before `cutoff_date` that have more files than their size requires.

        Returns the pre-compaction `data_files` listing. Concurrent appends are safe, but readers
        should wait, because a partition briefly has neither its old files nor its new ones.
        """
        self._finish_compaction()
        files_df = self.data_files()
        target_file_count = ceil(F.sum("length") / target_bytes).alias("wanted")
        days_df = (
            files_df.filter(col("day") < cutoff_date.isoformat())
            .groupBy("day")
            .agg(target_file_count, count("*").alias("files"))
            .filter(col("files") > col("wanted"))
        )
        paths_df = files_df.join(days_df, "day").select(
            format_string("day=%s/%s", "day", "name")
        )
        if not paths_df.isEmpty():
            self._stage_compaction(paths_df.toDF("file"), days_df)
            self._finish_compaction()
        return files_df

    def _stage_compaction(self, old_files_df: DataFrame, days_df: DataFrame) -> None:
        paths = [f"{self.path}/{name}" for (name,) in old_files_df.collect()]
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        salt = pmod(xxhash64(*df.columns), "wanted")
        num_files = days_df.agg(F.sum("wanted")).first()[0]
        compacted_df = (
            df.join(days_df, "day")
            .repartitionByRange(num_files, "day", salt)
            .select(*df.columns)
        )

        tmp_path = f"{self.path}/{make_unique_name('_pending')}"
        compacted_df.write.partitionBy("day").parquet(f"{tmp_path}/new")
        if (
            self.spark.read.schema(self.schema).parquet(f"{tmp_path}/new").count()
            != df.count()
        ):
            raise OSError(
                f"the new files in {tmp_path} do not hold all rows; nothing was replaced"
            )
        old_files_df.write.parquet(f"{tmp_path}/replaces")
        files.rename(self.spark, tmp_path, f"{self.path}/_compaction")
        _log.info(
            "merged %d files of %s into at most %d", len(paths), self.path, num_files
        )

    def _finish_compaction(self) -> None:
        staging_path = f"{self.path}/_compaction"
        if files.exists(self.spark, staging_path):
            for (name,) in self.spark.read.parquet(
                f"{staging_path}/replaces"
            ).toLocalIterator():
                if files.exists(self.spark, f"{self.path}/{name}"):
                    files.rename(
                        self.spark,
                        f"{self.path}/{name}",
                        f"{staging_path}/replaced/{name}",
                    )
            self._move_in(f"{staging_path}/new")
            files.retire_folder(self.spark, staging_path)

    def _move_in(self, staging_path: str) -> None:
        for day in files.list_entry_names(self.spark, staging_path):
            if day.startswith("day="):
                for name in files.list_entry_names(self.spark, f"{staging_path}/{day}"):
                    files.rename(
                        self.spark,
                        f"{staging_path}/{day}/{name}",
                        f"{self.path}/{day}/{name}",
                    )
