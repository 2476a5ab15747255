"""Order-dependent operations on sessions, users and other potentially skewed keys.

Most keys use a plain window. A hot key's rows are split into time slices that are processed in
parallel, and only a few rows per slice are exchanged across slice boundaries. The results are
exact regardless of the slice length.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    struct,
    when,
)

from shoptrail.functions.times import HOUR_SECONDS, time_bucket
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.skew import (
    Transform,
    transform_with_skew_split,
    merge_duplicates,
    unchanged,
)
from shoptrail.sources.scratch import materialize


def with_lead_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    offset_cols: Mapping[str, tuple[str, int]],
    slice_length: int = HOUR_SECONDS,
    sized_by: DataFrame | None = None,
    per_key: Transform = unchanged,
    always_merge: bool = False,
) -> DataFrame:
    """Add `lead` and `lag` columns within each key, handling skewed keys.

    `df` consists of `keys`, `order_by` and `copies`, the number of duplicates each row represents;
    duplicates may be merged. `offset_cols` maps each new column to a source column, which must not
    be null, and an offset: 1 is the next row and -1 the previous one. `order_by` starts with an
    integer timestamp. Rows where it is null are kept, but get null values and are never used as
    another row's lead or lag.

    `per_key` is a follow-up transform that never combines rows of different keys, such as a count
    per key. It runs in the tasks that sorted the keys, so only hot keys need another shuffle.
    With `always_merge`, duplicates are merged first for every key and count as a single row.
    """
    has_time = col(order_by[0]).isNotNull()
    key_window = Window.partitionBy(*keys).orderBy(*order_by)

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: when(has_time, lead(when(has_time, col(source)), offset).over(window))
            for name, (source, offset) in offset_cols.items()
        }

    def transform_regular_keys(subset: DataFrame) -> DataFrame:
        if always_merge:
            subset = merge_duplicates(subset)
        return per_key(subset.withColumns(build_offset_columns(key_window)))

    def transform_hot_keys(subset: DataFrame) -> DataFrame:
        max_offset = max(abs(offset) for _, offset in offset_cols.values())
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
        near_start = lag(order_by[0], max_offset).over(slice_window).isNull()
        near_end = lead(order_by[0], max_offset).over(slice_window).isNull()
        sliced = (
            merge_duplicates(subset)
            .withColumn("_slice", time_bucket(col(order_by[0]), slice_length))
            .withColumns(
                {
                    **build_offset_columns(slice_window),
                    "_at_cut": has_time & (near_start | near_end),
                }
            )
        )
        # An offset into another slice spans only boundary rows, so a window over those is enough.
        cross_slice_cols = {
            name: coalesce(name, value)
            for name, value in build_offset_columns(key_window).items()
        }
        boundary_rows = sliced.filter("_at_cut").withColumns(cross_slice_cols)
        combined = sliced.filter(~col("_at_cut")).unionByName(boundary_rows)
        return per_key(combined.drop("_slice", "_at_cut"))

    return transform_with_skew_split(
        df, keys, transform_regular_keys, transform_hot_keys, sized_by
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    slice_expr: Column,
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running `F.sum`, `F.min` or `F.max` of `value_col`, up to and including each row.

    `slice_expr` must be non-decreasing along `order_by`; it is null for all rows of an unsliced key.
    Each slice starts with a temporary carry row holding the aggregate of the preceding slices.
    """
    sliced = df.withColumns({"_slice": slice_expr, "_carry": lit(False)})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {value_col: agg_func(value_col).over(preceding_window), "_carry": lit(True)}
        )
        .filter(col(value_col).isNotNull())
    )
    running_window = _cumulative_window([*keys, "_slice"], [desc("_carry"), *order_by])
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(running_window))
        .filter(~col("_carry"))
        .drop("_slice", "_carry")
    )


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    return key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    direction: Literal["backward", "forward"] = "backward",
    slice_length: int = HOUR_SECONDS,
) -> DataFrame:
    """Join each left row to the nearest right row in time with the same key, as the struct `match`.

    A backward join finds the latest right row at or before the left row, and a forward join the
    earliest at or after it. Ties on the timestamp go to the smallest right row, comparing the other
    columns in order. `match` is null for unmatched rows, and rows with a null timestamp never
    match. Candidate row pairs are never generated.
    """
    sort_key = col(time_col) if direction == "backward" else -col(time_col)
    payload_cols = [name for name in right.columns if name not in (*keys, time_col)]
    # The running minimum of these structs, ordered by the sort key, is the nearest candidate.
    candidate = when(
        sort_key.isNotNull(),
        struct((-sort_key).alias("_distance"), time_col, *payload_cols),
    )
    timeline = left.withColumn("_is_left", lit(True)).unionByName(
        right.select(
            *keys, time_col, candidate.alias("_offer"), lit(False).alias("_is_left")
        ),
        allowMissingColumns=True,
    )
    is_left = col("_is_left")

    def join_regular_keys(subset: DataFrame) -> DataFrame:
        nearest = F.min("_offer").over(_cumulative_window(keys, [sort_key, is_left]))
        return subset.withColumn("match", nearest).filter(is_left)

    def join_hot_keys(subset: DataFrame) -> DataFrame:
        best_per_timestamp = subset.groupBy(*keys, time_col).agg(
            F.min("_offer").alias("_offer")
        )
        slice_expr = time_bucket(sort_key, slice_length)
        matches = with_running_aggregate(
            best_per_timestamp, keys, [sort_key], slice_expr, F.min, "_offer", "match"
        )
        # Materialize so that Spark has size statistics and can avoid shuffling the skewed left side.
        matches = materialize(matches.drop("_offer"), "matches")
        return join_lookup(subset.filter(is_left), matches, [*keys, time_col])

    return transform_with_skew_split(
        timeline, keys, join_regular_keys, join_hot_keys
    ).select(*left.columns, col("match").dropFields("_distance").alias("match"))


def sessionize(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: int
) -> DataFrame:
    """Group each key's time spans into runs separated by inactivity longer than `gap`.

    Adds `run_number` (1-based per key), `run_start` and `run_end`. Spans that start in the same
    time bucket of width `gap` always share a run, so hot keys only sort one row per bucket.
    """

    def assign_runs(subset: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(start_col)
        run_window = Window.partitionBy(*keys, "run_number")
        max_previous_end = F.max(end_col).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            subset.withColumn(
                "_opens_run",
                coalesce(col(start_col) - max_previous_end > gap, lit(True)),
            )
            .withColumn("run_number", count_if("_opens_run").over(key_window))
            .withColumn("run_start", F.min(start_col).over(run_window))
            .withColumn("run_end", F.max(end_col).over(run_window))
            .drop("_opens_run")
        )

    def assign_runs_by_bucket(subset: DataFrame) -> DataFrame:
        bucket_keys = [*keys, "_interval"]
        bucketed = subset.withColumn("_interval", time_bucket(col(start_col), gap))
        bucket_spans = bucketed.groupBy(*bucket_keys).agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)
        )
        return join_lookup(
            bucketed, assign_runs(bucket_spans).drop(start_col, end_col), bucket_keys
        ).drop("_interval")

    return transform_with_skew_split(spans, keys, assign_runs, assign_runs_by_bucket)
