"""Replay a stored message log in arrival order for order-sensitive jobs."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, lit, percentile_approx, unix_seconds

from shoptrail import schemas
from shoptrail.sources import files
from shoptrail.sources.scratch import make_unique_name
from shoptrail.sources.topics import MESSAGES_PER_CORE, SMALL_ROW_GROUPS

_SLICE_COLUMN = "from_second"
_EARLIEST_SECOND = -(2**62)


@dataclass(frozen=True)
class Replay:
    """Replays a log by moving arrival-time slices from `backlog` to `inbox`, one at a time."""

    spark: SparkSession
    backlog: str
    inbox: str

    @classmethod
    def stage(
        cls,
        messages: DataFrame,
        work_dir: str,
        num_slices: int,
        also_at: Sequence[datetime] = (),
    ) -> "Replay":
        """Stage a log in the job's working directory, unless an earlier run already did.

        The log is partitioned into `num_slices` slices of similar size, or more if needed to fit
        each in a micro-batch. Every timestamp in `also_at` also starts a slice, which may be empty.
        """
        spark = messages.sparkSession
        replay = cls(spark, f"{work_dir}/backlog", f"{work_dir}/inbox")
        if not files.exists(spark, replay.backlog):
            extra_boundaries = [int(timestamp.timestamp()) for timestamp in also_at]
            boundaries = lit(
                [
                    _EARLIEST_SECOND,
                    *_compute_slice_boundaries(messages, num_slices),
                    *extra_boundaries,
                ]
            )
            slice_start = array_max(
                F.filter(
                    boundaries, lambda boundary: boundary <= unix_seconds("received_at")
                )
            )
            staging_dir = f"{work_dir}/{make_unique_name('_pending')}"
            writer = messages.withColumn(_SLICE_COLUMN, slice_start).write.options(
                **SMALL_ROW_GROUPS
            )
            writer.partitionBy(_SLICE_COLUMN).parquet(staging_dir)
            for start_second in extra_boundaries:
                messages.limit(0).write.mode("ignore").parquet(
                    f"{staging_dir}/{_SLICE_COLUMN}={start_second}"
                )
            files.rename(spark, staging_dir, replay.backlog)
        files.make_folder(spark, replay.inbox)
        return replay

    def has_reached(self, target_time: datetime) -> bool:
        """Return whether a slice starting at or after `target_time` has been delivered."""
        return any(
            start_second >= target_time.timestamp()
            for start_second in self._slices(self.inbox)
        )

    def stream(self) -> DataFrame:
        """Return the delivered messages as a streaming DataFrame."""
        schema = f"{schemas.MESSAGES.toDDL()}, {_SLICE_COLUMN} bigint"
        return (
            self.spark.readStream.schema(schema).parquet(self.inbox).drop(_SLICE_COLUMN)
        )

    def deliveries(self) -> Iterator[int]:
        """Move each slice to the inbox and yield its start second so the caller can process it.

        After a restart, the last delivered slice is yielded again, as it may be partly processed.
        """
        yield from self._slices(self.inbox)[-1:]
        for start_second in self._slices(self.backlog):
            partition_dir = f"{_SLICE_COLUMN}={start_second}"
            files.rename(
                self.spark,
                f"{self.backlog}/{partition_dir}",
                f"{self.inbox}/{partition_dir}",
            )
            yield start_second

    def _slices(self, directory: str) -> list[int]:
        return files.parse_partition_values(
            files.list_entry_names(self.spark, directory), _SLICE_COLUMN
        )


def _compute_slice_boundaries(messages: DataFrame, min_slices: int) -> list[int]:
    batch_size = (
        MESSAGES_PER_CORE * messages.sparkSession.sparkContext.defaultParallelism
    )
    num_slices = max(min_slices, math.ceil(messages.count() / batch_size))
    if num_slices == 1:
        return []
    quantiles = [i / num_slices for i in range(1, num_slices)]
    boundaries = percentile_approx(
        unix_seconds("received_at"), quantiles, 50 * num_slices
    )
    return messages.agg(boundaries).first()[0] or []
