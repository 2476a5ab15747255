"""Expressions that classify actions and extract their attributes.

The predicates work on both raw and conformed actions; `categories`, `distinct_product_ids` and
`action_epoch_seconds` require conformed actions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count_if,
    lit,
    lower,
    trim,
    when,
)

from shoptrail.functions.text import distinct_integers
from shoptrail.functions.times import to_epoch_seconds

NO_CLICK = -1
ACTION_KINDS = ("click", "order", "pay")


def is_click() -> Column:
    """Check whether the action has a clicked category, regardless of its other fields."""
    category = col("click_category_id")
    return category.isNotNull() & (category != NO_CLICK)


def is_order() -> Column:
    """Check whether the action has ordered categories and is not a click."""
    return ~is_click() & col("order_category_ids").isNotNull()


def is_payment() -> Column:
    """Check whether the action has paid categories and is neither a click nor an order."""
    no_order = col("order_category_ids").isNull()
    return ~is_click() & no_order & col("pay_category_ids").isNotNull()


def is_product_click() -> Column:
    """Check whether an action of any kind has a clicked product. Product id 0 is valid."""
    return col("click_product_id") > NO_CLICK


def kind() -> Column:
    """Classify the action as `click`, `order`, `pay` or `none`, in that order of precedence."""
    return (
        when(is_click(), "click")
        .when(is_order(), "order")
        .when(is_payment(), "pay")
        .otherwise("none")
    )


def count_by_kind() -> list[Column]:
    """Build the `click_count`, `order_count` and `pay_count` aggregates for conformed actions."""
    return [
        count_if(col("kind") == name).alias(f"{name}_count") for name in ACTION_KINDS
    ]


def categories() -> Column:
    """Return the category ids for the action's kind as raw strings, including duplicates."""
    return (
        when(col("kind") == "click", array(col("click_category_id").cast("string")))
        .when(col("kind") == "order", col("order_category_ids"))
        .when(col("kind") == "pay", col("pay_category_ids"))
    )


def matching_category_ids(category_ids: Sequence[str]) -> Column:
    """Return the distinct `category_ids` found in the action's categories, in the given order."""
    return array_intersect(lit(list(category_ids)).cast("array<string>"), categories())


def distinct_product_ids() -> Column:
    """Return the distinct product ids of an order or payment, or null for other kinds."""
    product_ids = when(col("kind") == "order", col("order_product_ids")).when(
        col("kind") == "pay", col("pay_product_ids")
    )
    return distinct_integers(product_ids)


def is_search() -> Column:
    """Check whether the trimmed search keyword is non-empty. Null if the keyword is null."""
    return trim("search_keyword") != ""


def search_term() -> Column:
    """Return the search keyword, trimmed and lowercased."""
    return lower(trim("search_keyword"))


def action_epoch_seconds() -> Column:
    """Return `action_time` in epoch seconds, or null if it is missing."""
    return to_epoch_seconds(col("action_time"))
