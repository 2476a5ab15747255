"""Page dwell time: the whole seconds between an event and the next event in its session.

Dwell times are aggregated into a histogram before sorting. A page's distinct values are bounded by
the log's duration in seconds, so quantiles are exact and their cost does not grow with traffic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from shoptrail.functions.times import date_from_epoch_seconds
from shoptrail.operators.trails import with_adjacent_events, select_page_events


def _compute_dwell_times(actions: DataFrame) -> DataFrame:
    """Return timestamped events with `dwell` (null at session end) and their count in `rows`."""
    offsets = {"_previous": ("second", -1), "_next": ("second", 1)}
    is_session_start = col("_previous").isNull()
    copies = col("copies")
    last_copy = struct(
        (col("_next") - col("second")).alias("dwell"),
        lit(1).alias("rows"),
        (is_session_start & (copies == 1)).alias("has_entry"),
    )
    other_copies = struct(
        lit(0).alias("dwell"),
        (copies - 1).alias("rows"),
        is_session_start.alias("has_entry"),
    )
    dwell_records = when(copies > 1, array(last_copy, other_copies)).otherwise(
        array(last_copy)
    )
    return (
        with_adjacent_events(select_page_events(actions), offsets)
        .filter(col("second").isNotNull())
        .select("page_id", "second", inline(dwell_records))
    )


def _with_cumulative_counts(
    histogram: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_keys)
    dwell_count = F.sum(when(col("dwell").isNotNull(), col("rows")))
    return histogram.withColumns(
        {
            "_up_to": dwell_count.over(window.orderBy("dwell")),
            "dwell_count": dwell_count.over(window),
        }
    )


def _percentile(percent: int) -> Column:
    """Return the smallest dwell time whose cumulative share reaches `percent` (nearest rank)."""
    return F.min(
        when(col("_up_to") * 100 >= col("dwell_count") * percent, col("dwell"))
    )


def compute_page_engagement(actions: DataFrame) -> DataFrame:
    """Compute visits, entries, exits, bounces, and mean and median dwell time per page."""
    histogram = (
        _compute_dwell_times(actions)
        .groupBy("page_id", "dwell")
        .agg(F.sum("rows").alias("rows"), count_if("has_entry").alias("entries"))
    )

    def sum_at_session_end(name: str) -> Column:
        return F.sum(when(col("dwell").isNull(), col(name)).otherwise(0))

    total_dwell = F.sum(col("dwell").cast("double") * col("rows"))
    return (
        _with_cumulative_counts(histogram, ["page_id"])
        .groupBy("page_id")
        .agg(
            F.sum("rows").alias("visits"),
            F.sum("entries").alias("entries"),
            sum_at_session_end("rows").alias("exits"),
            sum_at_session_end("entries").alias("bounces"),
            (total_dwell / F.max("dwell_count")).alias("mean_dwell_seconds"),
            _percentile(50).alias("median_dwell_seconds"),
        )
    )


def compute_daily_dwell_quantiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute dwell time percentiles per day and page, in columns such as `p50`."""
    group_keys = ["day", "page_id"]
    histogram = (
        _compute_dwell_times(actions)
        .filter(col("dwell").isNotNull())
        .groupBy(
            date_from_epoch_seconds(col("second")).alias("day"), "page_id", "dwell"
        )
        .agg(F.sum("rows").alias("rows"))
    )
    return (
        _with_cumulative_counts(histogram, group_keys)
        .groupBy(*group_keys, "dwell_count")
        .agg(*(_percentile(percent).alias(f"p{percent}") for percent in percentiles))
    )
