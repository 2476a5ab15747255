"""Session-level aggregations. All functions take conformed actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    struct,
)

from shoptrail.functions.actions import is_search, count_by_kind
from shoptrail.operators.actions import row_weight
from shoptrail.operators.categories import COUNT_COLUMNS


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return each session's time range, entry and exit pages, and counts of timestamped actions."""
    sort_key = struct("action_time", "page_id")
    first, last = col("first"), col("last")
    return (
        actions.filter(col("action_time").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("action_count"),
            count_if(is_search()).alias("search_count"),
            *count_by_kind(),
            count_distinct("user_id").alias("user_count"),
        )
        .select(
            "session_id",
            first.action_time.alias("start_time"),
            last.action_time.alias("end_time"),
            (last.action_time - first.action_time)
            .cast("bigint")
            .alias("duration_seconds"),
            first.page_id.alias("entry_page"),
            last.page_id.alias("exit_page"),
            "action_count",
            "search_count",
            *COUNT_COLUMNS,
            "user_count",
        )
    )


def compute_length_histogram(actions: DataFrame) -> DataFrame:
    """Count sessions, and those that placed an order, per power-of-two length bucket."""
    sessions = actions.groupBy("session_id").agg(
        F.sum(row_weight(actions)).alias("length"),
        bool_or(col("kind") == "order").alias("ordered"),
    )
    lower_bound = F.pow(2.0, length(F.bin("length")) - 1).cast("bigint")
    buckets = sessions.groupBy(lower_bound.alias("min_length")).agg(
        count("*").alias("session_count"),
        count_if("ordered").alias("ordering_sessions"),
    )
    # There are at most 63 buckets, so it is safe to collect them into one row with their total.
    buckets_with_total = buckets.agg(
        collect_list(struct(*buckets.columns)).alias("bands"),
        F.sum("session_count").alias("total"),
    )
    return buckets_with_total.select(inline("bands"), "total").select(
        *buckets.columns, (col("session_count") / col("total")).alias("share")
    )
