"""Idempotent streaming sinks: replaying a micro-batch leaves the target table unchanged."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.session import overridden
from shoptrail.sources import files
from shoptrail.sources.batch_tables import BatchTable, KeyedTable, SnapshotTable

BatchSink = Callable[[DataFrame, int], None]


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer for Spark's file sink, whose metadata log gives exactly-once output."""
    return stream_df.writeStream.format("parquet").option("path", path)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the committed output of `build_append_writer`, which may still be empty."""
    files.make_folder(spark, path)
    return spark.read.schema(schema).parquet(path)


def build_upsert_writer(aggregate_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts the aggregate rows changed by each micro-batch."""
    writer = aggregate_df.writeStream.outputMode("update")
    return writer.foreachBatch(make_idempotent_sink(table, table.upsert))


def build_update_writer(
    stream_df: DataFrame, process_batch: BatchSink
) -> DataStreamWriter:
    """Build a writer that passes a stateful query's updated rows to `process_batch`.

    `process_batch` must evaluate each micro-batch exactly once.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive execution for stateful queries, but these are plain batch jobs.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(sink)


def build_snapshot_writer(
    aggregate_df: DataFrame,
    table: SnapshotTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that overwrites `table` with the transformed aggregate after each batch.

    This uses complete output mode, so the aggregate should be small.
    """

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(transform(batch_df), batch_id)

    return aggregate_df.writeStream.outputMode("complete").foreachBatch(
        make_idempotent_sink(table, write_snapshot)
    )


def make_idempotent_sink(table: BatchTable, write_batch: BatchSink) -> BatchSink:
    """Wrap a stateful query's `write_batch` to skip batches already committed to `table`.

    A replayed batch is still fully evaluated, because Spark only commits its state when it is.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return sink
