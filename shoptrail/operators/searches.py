"""Search term popularity and click attribution. All functions take conformed actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc, struct

from shoptrail.functions.actions import action_epoch_seconds, is_search, search_term
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.products import select_clicked_products
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.sequences import asof_join
from shoptrail.sources.scratch import materialize


def searches(actions: DataFrame) -> DataFrame:
    """Filter to search actions and add the normalised `term`."""
    return actions.filter(is_search()).withColumn("term", search_term())


def top_terms_per_area(actions: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` search terms per area, with their distinct user counts."""
    counts = (
        join_lookup(searches(actions), cities, ["city_id"])
        .groupBy("area", "term")
        .agg(
            count("*").alias("search_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    top = top_k_per_group(counts, ["area"], [desc("search_count"), asc("term")], k)
    return top.select("area", "place", "term", "search_count", "user_count")


def attribute_clicks_to_terms(actions: DataFrame) -> DataFrame:
    """Count timestamped searches and attributed product clicks per term, and find its top product.

    Each click is attributed to the latest search at or before it in the same session. Ties between
    searches in the same second are broken by the smallest term.
    """
    epoch_seconds = action_epoch_seconds().alias("second")
    search_events = materialize(
        searches(actions).select("session_id", epoch_seconds, "term"), "searches"
    )
    click_events = select_clicked_products(actions).select(
        "session_id", epoch_seconds, "product_id"
    )

    top_product = F.min(struct((-col("clicks")).alias("lead"), "product_id"))
    attributed_clicks = (
        asof_join(click_events, search_events, ["session_id"], "second")
        .filter(col("match").isNotNull())
        .groupBy(col("match.term").alias("term"), "product_id")
        .agg(count("*").alias("clicks"))
        .groupBy("term")
        .agg(
            F.sum("clicks").alias("click_count"),
            top_product["product_id"].alias("top_product_id"),
        )
    )
    return (
        search_events.dropna(subset="second")
        .groupBy("term")
        .agg(count("*").alias("search_count"))
        .join(attributed_clicks, "term", "left")
        .fillna(0, "click_count")
    )
