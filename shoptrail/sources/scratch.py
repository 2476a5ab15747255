"""Helpers for materializing, checkpointing and caching intermediate results.

Data written to the cluster's shared folder survives executor loss. It is not cleaned up, because
returned DataFrames may still read it, so configure a retention policy on the folder.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import overridden, runs_in_one_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def make_unique_name(label: str) -> str:
    """Append a random suffix to `label` to form a unique folder name or SQL identifier."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(label)}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    Use this for results shared by several downstream steps: each gets column pruning and predicate
    pushdown, and joins are planned using the table's actual size.
    """
    path = make_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared folder as the checkpoint directory, unless one is already set."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` with a reliable checkpoint in the shared folder."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed.

    The cache is populated eagerly so that joins in the block are planned using the actual size.
    """
    with cached_on_first_use(rows):
        rows.count()
        yield rows


@contextmanager
def cached_on_first_use(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` lazily, for a `with` block whose first action scans all rows anyway."""
    # Without this, AQE cannot coalesce small partitions or split skewed ones in the final stage.
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with overridden(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
