"""DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, inline, lit, struct

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Broadcast threshold in rows, about 50 MB for a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000

Batches = Iterator[pa.RecordBatch]


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, preventing Spark from re-evaluating them in downstream filters."""
    fields = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(fields)))


def is_broadcastable(keys: DataFrame) -> bool:
    """Check if a materialized fixed-width table is small enough to broadcast. Triggers a count."""
    return keys.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table `is_broadcastable`; otherwise return it unchanged."""
    return broadcast(keys) if is_broadcastable(keys) else keys


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls, other values and conflicting labels."""
    return (
        labels.select(doc_id(), col(label_col).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def propagate_import_path(spark: SparkSession) -> None:
    """Add this library's location on the driver to the Python workers' `PYTHONPATH`.

    This is sufficient on one machine or a shared mount. Otherwise, ship it with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[2])
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this library to the Arrow batches of each partition."""
    propagate_import_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function from this library to each group. The caller must bound the group size."""
    propagate_import_path(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)
