"""Helpers for creating, configuring and inspecting the Spark session."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
ROWS_PER_PARTITION = 2_000_000

# Joins on users, sessions and products rely on adaptive query execution (AQE) to split skewed
# partitions, even when that adds a shuffle downstream.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat their plans; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # By default, sketch aggregations fall back to sort-based aggregation above 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# Click counter state never expires, so clusters keep it on disk in RocksDB instead of on the heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if not runs_in_one_process(spark):
        for key, value in LARGE_STATE_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per core.

    Use this when the data size is unknown. Spark's default of 200 is ignored in local mode.
    """
    if runs_in_one_process(spark) and spark.conf.get(SHUFFLE_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return max(
        int(spark.conf.get(SHUFFLE_SETTING)), spark.sparkContext.defaultParallelism
    )


def get_partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count sized to `row_count`, for iterative jobs that AQE does not tune."""
    return max(
        math.ceil(row_count / ROWS_PER_PARTITION), spark.sparkContext.defaultParallelism
    )


def write_concurrently(
    write_fn: Callable[[str, DataFrame], DataFrame], tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(write_fn), name, df
            )
            for name, df in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
