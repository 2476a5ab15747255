"""Ad clicks seen against the rest of the warehouse. All functions take parsed clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, ceil, col, count, count_distinct, when

from shoptrail.functions.actions import action_epoch_seconds
from shoptrail.functions.text import as_integer
from shoptrail.functions.times import DAY_MILLIS
from shoptrail.operators.joins import with_membership_flag
from shoptrail.operators.sequences import asof_join
from shoptrail.sources.scratch import materialize


def get_shopper_clicks(clicks: DataFrame) -> DataFrame:
    """Cast `user_id` to an integer to match the action log, dropping clicks where that fails.

    `second` is the click time rounded up to a whole second, because action timestamps have
    one-second precision.
    """
    return clicks.withColumns(
        {"user_id": as_integer(col("user_id")), "second": ceil(col("ts") / 1_000)}
    ).dropna(subset="user_id")


def get_order_times(actions: DataFrame) -> DataFrame:
    """Return `user_id` and `second` for the orders in conformed actions that have both."""
    orders = actions.filter(col("kind") == "order")
    return orders.select("user_id", action_epoch_seconds().alias("second")).dropna()


def attribute_orders_to_ads(
    clicks: DataFrame, actions: DataFrame, lookback_millis: int = DAY_MILLIS
) -> DataFrame:
    """Count orders and buyers per ad by last-click attribution; `ad_id` is null if unattributed."""
    orders = materialize(
        get_order_times(actions).groupBy("user_id", "second").count(), "orders"
    )
    # The as-of join prefers small values, so invert to pick the latest click, then the highest id.
    candidate_clicks = get_shopper_clicks(clicks).select(
        "user_id",
        "second",
        (-col("ts")).alias("latest_first"),
        bitwise_not("message_id").alias("greatest_first"),
        "ts",
        "ad_id",
    )
    within_lookback = col("second") * 1_000 - col("match.ts") <= lookback_millis
    return (
        asof_join(orders, candidate_clicks, ["user_id"], "second")
        .groupBy(when(within_lookback, col("match.ad_id")).alias("ad_id"))
        .agg(
            F.sum("count").alias("order_count"),
            count_distinct("user_id").alias("buyer_count"),
        )
    )


def reconcile_locations(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Count clicks per area and city, and validate each pair against the city table."""
    known_locations = cities.select("area", col("city_name").alias("city"))
    locations = clicks.groupBy("area", "city").agg(count("*").alias("click_count"))
    locations = with_membership_flag(locations, known_locations, "pair_known")
    locations = with_membership_flag(
        locations, known_locations.select("city"), "city_known"
    )
    status = (
        when(col("pair_known"), "ok")
        .when(col("city_known"), "wrong_area")
        .otherwise("unknown_city")
    )
    return locations.select("area", "city", status.alias("status"), "click_count")
