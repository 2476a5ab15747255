"""Mine frequent category sets and page sequences with MLlib's PrefixSpan."""

import math
from fractions import Fraction
from functools import partial

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.functions.times import time_bucket
from shoptrail.operators.skew import transform_with_skew_split
from shoptrail.operators.trails import (
    collect_hourly_trails,
    select_page_events,
    whole_trails,
)
from shoptrail.session import get_partitions_for_rows
from shoptrail.sources.scratch import materialize

# PrefixSpan switches to local processing once a projected database has at most this many items.
_ITEMS_PER_TASK = 250_000
_HOURS_PER_WEEK = 168


def find_frequent_category_sets(
    actions: DataFrame,
    min_baskets: int = 5,
    min_support: float = 0.005,
    max_size: int = 5,
) -> DataFrame:
    """Return the category sets that occur frequently in orders. Expects conformed actions.

    A subset of a basket is a subsequence of the sorted basket. Unlike FP-growth, PrefixSpan can
    stop at `max_size`, which avoids enumerating every subset of a repeated bulk order.
    """
    basket = sort_array(array_distinct(array_remove("order_category_ids", "")))
    baskets = actions.filter(col("kind") == "order").select(basket.alias("items"))
    patterns = _find_frequent_subsequences(
        baskets.filter(array_size("items") > 0), min_baskets, min_support, max_size
    )
    return patterns.toDF("categories", "basket_count", "support")


def find_frequent_page_sequences(
    actions: DataFrame,
    min_sessions: int = 10,
    min_support: float = 0.05,
    max_length: int = 7,
) -> DataFrame:
    """Return sequences of two or more pages that occur frequently in sessions, allowing gaps.

    Expects conformed actions. Skewed sessions are aggregated by hour, then by week, and pruned at
    each stage, so even a very long one reduces to a short array with the same subsequences up to
    `max_length`.
    """

    def collect_in_stages(page_events: DataFrame) -> DataFrame:
        hourly = collect_hourly_trails(page_events, max_length)
        hourly = hourly.withColumn("week", time_bucket(col("hour"), _HOURS_PER_WEEK))
        weekly = _concat_sequences(hourly, ["session_id", "week"], "hour", max_length)
        return _concat_sequences(weekly, ["session_id"], "week", max_length)

    collect_directly = partial(whole_trails, most_copies=max_length)
    trails = transform_with_skew_split(
        select_page_events(actions), ["session_id"], collect_directly, collect_in_stages
    )
    patterns = _find_frequent_subsequences(
        trails.select(prune_redundant_pages(col("pages"), max_length).alias("items")),
        min_sessions,
        min_support,
        max_length,
    )
    return patterns.toDF("pages", "session_count", "support").filter(
        array_size("pages") > 1
    )


def prune_redundant_pages(pages: Column, max_length: int, block: int = 256) -> Column:
    """Drop pages that add no new subsequence of up to `max_length` pages to the array.

    A position's depth is the length of the shortest subsequence that is first completed there.
    Greedy leftmost matching of a sequence only uses positions no deeper than its length, so deeper
    ones can be dropped (Fleischer and Kufleitner, "Testing Simon's Congruence", 2018).
    `levels[d - 1]` holds the pages that would be deeper than `d` if they came next.

    Appending copies the array, so the input is processed `block` pages at a time. Arrays that fit
    in one block are cheaper to mine than to prune and are returned unchanged.
    """
    initial_state = struct(array(), array()).cast(
        "struct<kept: array<bigint>, levels: array<array<bigint>>>"
    )

    def get_redundant_pages(state: Column) -> Column:
        return get(state.levels, max_length - 1)

    def merge_page(state: Column, page: Column) -> Column:
        level_index = array_size(
            F.filter(state.levels, lambda level: array_contains(level, page))
        )
        new_level = array_append(
            coalesce(get(state.levels, level_index), array()), page
        )
        next_state = struct(
            concat(state.kept, array(page)).alias("kept"),
            concat(F.slice(state.levels, 1, level_index), array(new_level)).alias(
                "levels"
            ),
        )
        return when(array_contains(get_redundant_pages(state), page), state).otherwise(
            next_state
        )

    def merge_block(state: Column, start: Column) -> Column:
        block_pages = F.slice(pages, start, block)
        next_state = aggregate(
            block_pages,
            initial_state.withField("levels", state.levels),
            merge_page,
            lambda acc: acc.withField("kept", concat(state.kept, acc.kept)),
        )
        is_redundant = (
            array_size(array_except(block_pages, get_redundant_pages(state))) == 0
        )
        return when(is_redundant, state).otherwise(next_state)

    size = array_size(pages)
    starts = sequence(lit(1), size, lit(block))
    return when(
        size > block, aggregate(starts, initial_state, merge_block)["kept"]
    ).otherwise(pages)


def _concat_sequences(
    df: DataFrame, group_cols: list[str], order_col: str, max_length: int
) -> DataFrame:
    segment = struct(
        order_col, prune_redundant_pages(col("pages"), max_length).alias("pages")
    )
    concatenated = flatten(sort_array(collect_list(segment))["pages"])
    return df.groupBy(*group_cols).agg(concatenated.alias("pages"))


def _find_frequent_subsequences(
    df: DataFrame, min_count: int, min_support: float, max_length: int
) -> DataFrame:
    """Return subsequences of `items` that meet both thresholds, with their count and support."""
    materialized = materialize(df, "sequences")
    row_count, item_count = materialized.agg(
        count("*"), F.sum(array_size("items"))
    ).first()
    required_count = max(
        min_count, math.ceil(Fraction(str(min_support)) * row_count), 1
    )
    if required_count > row_count:
        return materialized.limit(0).select("items", lit(0).cast("bigint"), lit(0.0))
    prefix_span = PrefixSpan(
        # PrefixSpan rounds minSupport * row count up. Subtract 0.5 to guard against float error.
        minSupport=(required_count - 0.5) / row_count,
        maxPatternLength=max_length,
        maxLocalProjDBSize=_ITEMS_PER_TASK,
    )
    sequences = materialized.select(
        transform("items", lambda item: array(item)).alias("sequence")
    )
    repartitioned = sequences.repartition(
        get_partitions_for_rows(df.sparkSession, item_count)
    )
    patterns = prefix_span.findFrequentSequentialPatterns(repartitioned)
    return patterns.select(flatten("sequence"), "freq", col("freq") / row_count)
