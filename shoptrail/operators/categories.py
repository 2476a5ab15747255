"""Category popularity metrics. All functions take conformed actions, weighted or unweighted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    asc,
    asc_nulls_first,
    col,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from shoptrail.functions.actions import ACTION_KINDS, categories
from shoptrail.functions.text import as_integer
from shoptrail.operators.actions import row_weight
from shoptrail.operators.cohorts import compute_user_weights
from shoptrail.operators.joins import join_lookup, with_membership_flag
from shoptrail.operators.ranking import top_k, top_k_per_group

COUNT_COLUMNS = tuple(f"{kind}_count" for kind in ACTION_KINDS)
AGE_BAND_YEARS = 10


def popularity_sort_order() -> list[Column]:
    """Return sort keys: clicks, orders and payments descending, then the string ID ascending."""
    return [*map(desc, COUNT_COLUMNS), asc("category_id")]


def count_sum_exprs() -> list[Column]:
    """Return sum expressions that roll up the click, order and payment counts."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def touching(actions: DataFrame, category_ids: Sequence[str]) -> DataFrame:
    """Filter to actions that reference any of `category_ids` in the column for their kind."""
    return actions.filter(
        arrays_overlap(categories(), lit(list(category_ids)).cast("array<string>"))
    )


def explode_categories(actions: DataFrame, once_per_action: bool = False) -> DataFrame:
    """Explode each action into one row per referenced category, stored in `category_id`."""
    category_ids = array_distinct(categories()) if once_per_action else categories()
    return actions.withColumn("category_id", explode(category_ids))


def count_by_category(actions: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Count clicks, orders and payments per category in one pass, including duplicates in lists."""
    weight = row_weight(actions)
    count_exprs = [
        F.sum(when(col("kind") == kind, weight).otherwise(0)).alias(name)
        for kind, name in zip(ACTION_KINDS, COUNT_COLUMNS)
    ]
    return explode_categories(actions).groupBy(*by, "category_id").agg(*count_exprs)


def with_conversion_rates(counts: DataFrame) -> DataFrame:
    """Add orders per click and payments per order; null where the denominator is 0."""
    return counts.withColumns(
        {
            "order_rate": try_divide("order_count", "click_count"),
            "pay_rate": try_divide("pay_count", "order_count"),
        }
    )


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most popular categories with their counts."""
    return top_k(count_by_category(actions), popularity_sort_order(), k)


def explode_selected_categories(
    actions: DataFrame, selected_categories: DataFrame
) -> DataFrame:
    """Return one row per action and distinct category, restricted to `selected_categories`."""
    exploded = explode_categories(actions, once_per_action=True)
    return join_lookup(
        exploded,
        selected_categories.select("category_id"),
        ["category_id"],
        "left_semi",
    )


def count_by_session(category_actions: DataFrame) -> DataFrame:
    """Count actions of all three kinds per category and session, published as `click_count`."""
    return category_actions.groupBy("category_id", "session_id").agg(
        F.sum(row_weight(category_actions)).alias("click_count")
    )


def top_sessions_from_counts(
    counts: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` `count_by_session` rows per category; break ties by lowest session ID."""
    order_by = [desc("click_count"), asc_nulls_first("session_id")]
    return top_k_per_group(counts, [*by, "category_id"], order_by, k)


def top_sessions(
    actions: DataFrame, selected_categories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` sessions by action count in each selected category."""
    return top_sessions_from_counts(
        count_by_session(explode_selected_categories(actions, selected_categories)), k
    ).drop("place")


def daily_top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` categories per date, with their rank on the previous calendar day."""
    counts = count_by_category(actions.filter(col("date").isNotNull()), ["date"])
    rank = row_number().over(
        Window.partitionBy("date").orderBy(*popularity_sort_order())
    )
    category_window = Window.partitionBy("category_id").orderBy("date")
    has_previous_day = datediff("date", lag("date").over(category_window)) == 1
    return (
        counts.withColumn("place", rank)
        .withColumn(
            "previous_place", when(has_previous_day, lag("place").over(category_window))
        )
        .filter(col("place") <= k)
        .select("date", "place", "category_id", *COUNT_COLUMNS, "previous_place")
    )


def segment_top_categories(
    actions: DataFrame, users: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` categories per age band, gender and occupation."""
    segment_keys = ["age_band", "gender", "professional"]
    age_band = floor(col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS
    user_weights = compute_user_weights(
        users.withColumn("age_band", age_band), *segment_keys
    )
    counts = count_by_category(
        join_lookup(actions, user_weights, ["user_id"]), segment_keys
    )
    return top_k_per_group(counts, segment_keys, popularity_sort_order(), k).select(
        *segment_keys, "place", "category_id", *COUNT_COLUMNS
    )


def top_categories_excluding_banned(
    actions: DataFrame, banned: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` categories excluding banned users, with the number of clicks removed.

    `banned` stores `user_id` in the ad log's format, so it is parsed as an integer for the join.
    """
    banned_ids = banned.select(as_integer(col("user_id")).alias("user_id")).dropna()
    counts = count_by_category(
        with_membership_flag(actions, banned_ids, "removed"), ["removed"]
    )
    is_banned = col("removed")
    adjusted_counts = counts.groupBy("category_id").agg(
        *(F.sum(when(~is_banned, col(name))).alias(name) for name in COUNT_COLUMNS),
        F.sum(when(is_banned, col("click_count")).otherwise(0)).alias("removed_clicks"),
    )
    return top_k(
        adjusted_counts.filter(col("click_count").isNotNull()),
        popularity_sort_order(),
        k,
    )
