"""Incremental updates to stored tables. Every function is idempotent."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shoptrail.functions.ads import counter_key
from shoptrail.functions.times import as_date
from shoptrail.operators.categories import (
    COUNT_COLUMNS,
    count_by_category,
    count_sum_exprs,
)
from shoptrail.sources.batch_tables import SEED_BATCH, AppendTable, KeyedTable
from shoptrail.sources.scratch import materialize
from shoptrail.sources.warehouse import Warehouse

# Partition column for raw actions: the parsed date, stored alongside the original string.
DAY_PARTITION = "day"


def _with_day_partition(raw_actions: DataFrame) -> DataFrame:
    return raw_actions.withColumn(DAY_PARTITION, as_date(col("date")))


def write_partitioned_by_day(
    warehouse: Warehouse, table: str, raw_actions: DataFrame
) -> None:
    """Write raw actions partitioned by date, with a separate partition for null dates."""
    warehouse.replace(table, _with_day_partition(raw_actions), [DAY_PARTITION])


def overwrite_day_partitions(
    warehouse: Warehouse,
    table: str,
    raw_actions: DataFrame,
    start_date: date,
    end_date: date,
) -> None:
    """Overwrite the partitions in the inclusive date range with deduplicated raw actions.

    Partitions in the range with no rows in `raw_actions` are dropped. Those outside are untouched.
    """
    in_range = raw_actions.filter(
        col("date").between(start_date.isoformat(), end_date.isoformat())
    )
    incoming = _with_day_partition(in_range).dropna(subset=DAY_PARTITION)
    warehouse.replace_partitions(table, incoming.distinct(), [DAY_PARTITION])

    existing = warehouse.read(table).filter(
        col(DAY_PARTITION).between(start_date, end_date)
    )
    stale_partitions = (
        existing.select(DAY_PARTITION)
        .distinct()
        .subtract(incoming.select(DAY_PARTITION).distinct())
    )
    warehouse.drop_days(
        table, DAY_PARTITION, [day for (day,) in stale_partitions.collect()]
    )


def open_daily_category_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of category counts by event date."""
    count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    schema = f"day date, category_id string, {count_fields}, last_delivered date"
    return KeyedTable(spark, path, schema, ["day", "category_id"])


def merge_new_dates(table: KeyedTable, actions: DataFrame, deliveries: int = 3) -> None:
    """Merge counts of conformed actions with an unprocessed `date` into the daily category table.

    `table` comes from `open_daily_category_table`. Whole dates are applied in up to `deliveries`
    batches, oldest first. Each batch's dates go to a write-ahead log before its counts are
    upserted, so the next run completes an interrupted batch.
    """
    log = AppendTable(
        table.spark, f"{table.path}/_deliveries", "date date, delivery bigint"
    )
    next_batch_id = table.next_batch()
    unprocessed = actions.join(log.read(before=next_batch_id), "date", "left_anti")
    day = col("action_time").cast("date").alias("day")
    pending = materialize(
        count_by_category(unprocessed, [day, "date"]), "deliveries"
    ).dropna()

    unlogged = pending.select("date").distinct().join(log.read(), "date", "left_anti")
    dates = sorted(row.date for row in unlogged.collect())
    batch_size = max(math.ceil(len(dates) / deliveries), 1)
    for batch_id, start in enumerate(
        range(0, len(dates), batch_size), log.next_batch()
    ):
        batch_dates = unlogged.filter(
            col("date").isin(dates[start : start + batch_size])
        )
        log.append(
            batch_dates.withColumn("delivery", lit(batch_id).cast("bigint")), batch_id
        )

    for batch_id in range(next_batch_id, log.next_batch()):
        batch_dates = log.read().filter(col("delivery") == batch_id)
        updates = pending.join(batch_dates, "date", "left_semi").withColumnRenamed(
            "date", "last_delivered"
        )
        merged = (
            updates.unionByName(table.lookup(updates.select(*table.keys)))
            .groupBy(*table.keys)
            .agg(*count_sum_exprs(), F.max("last_delivered").alias("last_delivered"))
        )
        table.upsert(merged, batch_id)


def open_counter_store(
    spark: SparkSession, path: str, stored_counters: DataFrame
) -> KeyedTable:
    """Open the string-keyed counter table, seeding it from `stored_counters` if it is new."""
    schema = "counter_key string, click_count bigint, outcome string"
    store = KeyedTable(spark, path, schema, ["counter_key"])
    seed = stored_counters.select(
        "counter_key",
        col("stored_count").alias("click_count"),
        lit("kept").alias("outcome"),
    )
    store.upsert(seed, SEED_BATCH)
    return store


def upsert_click_counts(store: KeyedTable, clicks: DataFrame, batch_id: int) -> None:
    """Add a batch of parsed clicks to the counter store, skipping batches already applied.

    `outcome` records whether a counter's latest change was an insert or an update.
    """
    increments = clicks.groupBy(counter_key().alias("counter_key")).count()
    previous_count = col("click_count")
    updates = increments.join(
        store.read(before=batch_id), "counter_key", "left"
    ).select(
        "counter_key",
        (coalesce(previous_count, lit(0)) + col("count")).alias("click_count"),
        when(previous_count.isNull(), "inserted").otherwise("updated").alias("outcome"),
    )
    store.upsert(updates, batch_id)
