"""Approximate counts from fixed-size mergeable sketches, for when exact counts are too costly."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from shoptrail.operators.categories import explode_categories
from shoptrail.operators.searches import searches
from shoptrail.session import get_shuffle_partitions

# HyperLogLog with 2^14 registers takes at most about 8 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because sketches skip empty strings."""
    hashed_value = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed_value, SKETCH_PRECISION)


def estimate_category_visitors(actions: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per date and category from conformed actions."""
    return (
        explode_categories(actions.filter(col("date").isNotNull()))
        .groupBy("date", "category_id")
        .agg(
            hll_sketch_estimate(_distinct_sketch("user_id")).alias("user_estimate"),
            hll_sketch_estimate(_distinct_sketch("session_id")).alias(
                "session_estimate"
            ),
        )
    )


def build_daily_ad_summaries(clicks: DataFrame) -> DataFrame:
    """Compute the exact `click_count` and a `users` sketch per day and ad, ready to be stored."""
    return clicks.groupBy("day", "ad_id").agg(
        count("*").alias("click_count"), _distinct_sketch("user_id").alias("users")
    )


def estimate_ad_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each ad's daily and trailing `days`-day reach using only its daily summaries."""
    epoch_day = unix_date(col("day").cast("date"))
    trailing_window = (
        Window.partitionBy("ad_id").orderBy(epoch_day).rangeBetween(1 - days, 0)
    )
    return summaries.select(
        "day",
        "ad_id",
        "click_count",
        hll_sketch_estimate("users").alias("reach_1d"),
        hll_sketch_estimate(hll_union_agg("users").over(trailing_window)).alias(
            f"reach_{days}d"
        ),
    )


def estimate_frequent_search_terms(
    actions: DataFrame, min_share: float = 0.002, error_share: float = 0.001
) -> DataFrame:
    """Find terms that make up at least `min_share` of all searches, without counting the long tail.

    The estimation error is less than half of `error_share` of all searches, so no term below
    `min_share - error_share` is reported. Each task keeps one frequent-items sketch, and the
    sketches are merged in two levels so that no task receives them all.
    """
    max_items_tracked = math.ceil(8 / error_share)
    share_threshold = min_share - error_share / 2
    num_merge_groups = math.isqrt(get_shuffle_partitions(actions.sparkSession) * 8)
    sketch = call_function(
        "approx_top_k_accumulate", col("term"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_terms = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / share_threshold))
    )
    return (
        searches(actions)
        .groupBy((spark_partition_id() % num_merge_groups).alias("merger"))
        .agg(sketch.alias("sketch"), count("*").alias("searches"))
        # Unlike a global aggregate, grouping by a constant yields no row to estimate on empty input.
        .groupBy(lit("all"))
        .agg(top_terms.alias("leaders"), F.sum("searches").alias("searches"))
        .select(inline("leaders"), "searches")
        .filter(col("count") >= share_threshold * col("searches"))
        .select(col("item").alias("term"), col("count").alias("search_estimate"))
    )


def estimate_audience_overlaps(actions: DataFrame) -> DataFrame:
    """For each pair of categories, estimate how many users clicked either and how many both.

    The log is aggregated to one sketch per category. The sketches are then self-joined, giving one
    pair per output row, on a grid of hash blocks that distributes the work across tasks.
    """
    audiences = (
        actions.filter(col("kind") == "click")
        .groupBy("click_category_id")
        .agg(_distinct_sketch("user_id").alias("users"))
        .filter(hll_sketch_estimate("users") > 0)
    )
    num_partitions = get_shuffle_partitions(actions.sparkSession)
    num_blocks = 2 * math.isqrt(num_partitions)

    def replicate_across_blocks(side: str, other_side: str) -> DataFrame:
        return (
            audiences.toDF(f"category_{side}", f"users_{side}")
            .withColumn(
                f"block_{side}", pmod(F.hash(f"category_{side}"), lit(num_blocks))
            )
            .withColumn(
                f"block_{other_side}", explode(sequence(lit(0), lit(num_blocks - 1)))
            )
            .repartition(num_partitions, "block_a", "block_b")
        )

    pairs = (
        replicate_across_blocks("a", "b")
        .join(replicate_across_blocks("b", "a").hint("merge"), ["block_a", "block_b"])
        .filter(col("category_a") < col("category_b"))
    )
    size_a = hll_sketch_estimate("users_a")
    size_b = hll_sketch_estimate("users_b")
    union_size = hll_sketch_estimate(hll_union("users_a", "users_b"))
    intersection_size = greatest(
        least(size_a + size_b - union_size, size_a, size_b, union_size), lit(0)
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_estimate"),
        intersection_size.alias("both_estimate"),
    )
