"""Tests that skewed keys are detected and their rows are distributed across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
)

from shoptrail.functions.times import from_epoch_seconds
from shoptrail.operators import sequences, skew, trails
from shoptrail.plans import steps
from shoptrail.session import overridden
from tests.support import assert_rows

ROW_COUNT = 300_000


def log(spark, hot_key, hot_key_clock):
    """Build a skewed log where one hot key has a third of the rows and other keys have a few each."""
    row_id = col("id")
    is_hot = row_id % 3 == 0
    regular_key = floor(row_id / 10).cast("string")
    return spark.range(ROW_COUNT, numPartitions=8).select(
        when(is_hot, lit(hot_key)).otherwise(regular_key).alias("key"),
        when(is_hot, hot_key_clock).otherwise(row_id).alias("clock"),
        lit(1).alias("copies"),
    )


def count_by_route(df):
    def tag_route(route):
        return lambda split_df: split_df.withColumn("route", lit(route))

    return (
        skew.transform_with_skew_split(
            df, ["key"], tag_route("usual"), tag_route("busy")
        )
        .groupBy("route")
        .count()
    )


def max_rows_per_task(df):
    """Return the largest row count produced by any task in the final stage."""
    with overridden(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        # Reference every column so the optimizer cannot prune any window expression.
        partition_stats = df.groupBy(spark_partition_id()).agg(
            count("*"), F.max(F.hash(*df.columns))
        )
        return max(size for _, size, _ in partition_stats.collect())


@pytest.mark.parametrize("busy_key", ["robot", "", None])
def test_skew_split_isolates_hot_key(spark, busy_key):
    assert_rows(
        count_by_route(log(spark, busy_key, col("id"))),
        [("busy", 100_000), ("usual", 200_000)],
    )


def test_skew_split_is_skipped_without_hot_keys(spark):
    df = log(spark, "robot", col("id")).filter("key != 'robot'")
    assert (
        skew.transform_with_skew_split(
            df, ["key"], usual=lambda split_df: split_df, busy=None
        )
        is df
    )


def test_skew_split_preserves_rows_when_hot_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MOST_BUSY_KEYS", 2)
    df = spark.range(ROW_COUNT).select((col("id") % 3).alias("key"))
    assert_rows(count_by_route(df), [("busy", 200_000), ("usual", 100_000)])


@pytest.mark.parametrize(
    "busy_clock", ["id", "0"], ids=["endless session", "flood of copies"]
)
def test_hot_key_rows_are_distributed_across_tasks(spark, busy_clock):
    df = log(spark, "robot", expr(busy_clock))
    right_df = df.select("key", "clock", col("clock").alias("offer"))
    lead_df = sequences.with_lead_lag(df, ["key"], ["clock"], {"next": ("clock", 1)})
    joined_df = sequences.asof_join(df, right_df, ["key"], "clock")
    assert lead_df.agg(F.sum("copies")).first()[0] == joined_df.count() == ROW_COUNT
    assert max_rows_per_task(lead_df) < ROW_COUNT / 5
    assert max_rows_per_task(joined_df) < ROW_COUNT / 5


def make_skewed_page_log(spark):
    """Build conformed actions where a bot stays on page 9 and other sessions visit pages 0 to 3."""
    row_id = col("id")
    is_robot = row_id < ROW_COUNT // 3
    session_id = when(is_robot, "robot").otherwise(floor(row_id / 4).cast("string"))
    return spark.range(ROW_COUNT, numPartitions=8).select(
        session_id.alias("session_id"),
        from_epoch_seconds(row_id).alias("action_time"),
        when(is_robot, 9).otherwise(row_id % 4).alias("page_id"),
    )


@pytest.fixture
def small_sorts(spark, monkeypatch):
    """Lower and return the target rows per sort task so the test logs need several tasks per core."""
    rows_per_task = ROW_COUNT // (8 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(skew, "ROWS_PER_SORT", rows_per_task)
    return rows_per_task


@pytest.mark.parametrize(
    "kept", ["true", "key != 'robot'"], ids=["one busy", "none busy"]
)
def test_large_log_is_sorted_in_bounded_partitions(spark, small_sorts, kept):
    df = log(spark, "robot", col("id")).filter(kept)
    lead_df = sequences.with_lead_lag(df, ["key"], ["clock"], {"next": ("clock", 1)})
    partition_stats = lead_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") != "robot"), F.max("next")
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    assert sum(sizes) == 200_000
    assert max(sizes) < 1.5 * small_sorts


def test_path_counts_are_exact_with_small_partitions(spark, small_sorts):
    assert_rows(
        trails.top_paths(make_skewed_page_log(spark)),
        [(9, 9, 9, 99_998, 1), (0, 1, 2, 50_000, 50_000), (1, 2, 3, 50_000, 50_000)],
    )


def test_transitions_are_counted_within_sort_partitions(spark, small_sorts):
    transitions_df = trails.session_moves(
        trails.select_page_events(make_skewed_page_log(spark))
    )
    partition_stats = (
        transitions_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("moves"))
        .collect()
    )
    assert sum(size for _, size, _ in partition_stats) == 150_001
    assert sum(total for *_, total in partition_stats) == 150_000 + 99_999
    assert max(size for _, size, _ in partition_stats) < 1.5 * small_sorts


def test_steps_are_labelled_in_bounded_partitions(spark, small_sorts, tmp_path):
    actions_df = make_skewed_page_log(spark).withColumn(
        "action_time", col("action_time").cast("string")
    )
    actions_df.write.parquet(str(tmp_path / "user_visit_action.parquet"))
    labels_df = steps.step_labels(spark, str(tmp_path))
    assert_rows(
        labels_df.groupBy("page_flow", "source_page_id").sum("moves"),
        [
            ("0->1", 0, 50_000),
            ("1->2", 1, 50_000),
            ("2->3", 2, 50_000),
            ("9->9", 9, 99_999),
        ],
    )
    partition_stats = labels_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_stats) < 1.5 * small_sorts
