"""Product funnel metrics, from click to payment. All functions take conformed actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, explode, lit, try_divide, when

from shoptrail.functions.actions import (
    action_epoch_seconds,
    is_product_click,
    count_by_kind,
    distinct_product_ids,
)
from shoptrail.functions.times import DAY_SECONDS, from_epoch_seconds
from shoptrail.operators.actions import row_weight
from shoptrail.operators.categories import COUNT_COLUMNS
from shoptrail.operators.joins import with_group_totals
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.sequences import asof_join, with_lead_lag
from shoptrail.sources.scratch import materialize


def listed_products(actions: DataFrame, *kinds: str) -> DataFrame:
    """Explode each action of the given kinds into one row per distinct `product_id`."""
    return actions.filter(col("kind").isin(*kinds)).withColumn(
        "product_id", explode(distinct_product_ids())
    )


def select_clicked_products(actions: DataFrame) -> DataFrame:
    """Return product clicks, with the clicked product in `product_id`."""
    return actions.filter(is_product_click()).withColumn(
        "product_id", col("click_product_id")
    )


def compute_funnel_counts(actions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count clicks, orders and payments per catalogue product, including those with no activity."""
    clicks = select_clicked_products(actions).select(
        "product_id", lit("click").alias("kind")
    )
    purchases = listed_products(actions, "order", "pay").select("product_id", "kind")
    counts = clicks.unionByName(purchases).groupBy("product_id").agg(*count_by_kind())
    return (
        catalogue.groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"))
        .join(counts, "product_id", "left")
        .fillna(0, list(COUNT_COLUMNS))
        .withColumn("pay_rate", try_divide("pay_count", "click_count"))
    )


def match_payments(actions: DataFrame, within_seconds: int = DAY_SECONDS) -> DataFrame:
    """Match each ordered product to the user's first payment for it in the time window, if any."""
    purchases = materialize(
        listed_products(actions, "order", "pay")
        .select("kind", "user_id", "product_id", action_epoch_seconds().alias("second"))
        .distinct(),
        "purchases",
    ).dropna()
    matched = asof_join(
        purchases.filter(col("kind") == "order").drop("kind"),
        purchases.filter(col("kind") == "pay").drop("kind"),
        ["user_id", "product_id"],
        "second",
        direction="forward",
        slice_length=DAY_SECONDS,
    )
    delay = col("match.second") - col("second")
    is_within_window = delay <= within_seconds
    return matched.select(
        "user_id",
        from_epoch_seconds(col("second")).alias("ordered_at"),
        "product_id",
        when(is_within_window, from_epoch_seconds(col("match.second"))).alias(
            "paid_at"
        ),
        when(is_within_window, delay).alias("delay_seconds"),
    )


def select_click_events(actions: DataFrame) -> DataFrame:
    """Return product clicks as `session_id, second, product_id, copies`."""
    epoch_seconds = action_epoch_seconds().alias("second")
    weight = row_weight(actions).alias("copies")
    return select_clicked_products(actions).select(
        "session_id", epoch_seconds, "product_id", weight
    )


def count_product_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions between different products clicked consecutively in a session."""
    transitions = with_lead_lag(
        select_click_events(actions),
        ["session_id"],
        ["second", "product_id"],
        {"next_product_id": ("product_id", 1)},
    )
    return (
        transitions.filter(col("product_id") != col("next_product_id"))
        .groupBy("product_id", "next_product_id")
        .agg(count("*").alias("hop_count"))
    )


def top_next_products(actions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products clicked after each product, with their share of transitions."""
    transitions = with_group_totals(
        count_product_transitions(actions), ["product_id"], all_hops="hop_count"
    )
    order_by = [desc("hop_count"), asc("next_product_id")]
    return top_k_per_group(transitions, ["product_id"], order_by, k).select(
        "product_id",
        "place",
        "next_product_id",
        "hop_count",
        (col("hop_count") / col("all_hops")).alias("share"),
    )
