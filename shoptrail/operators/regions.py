"""Click and purchase metrics by sales area and city.

Clicks are pre-aggregated by city and product before dimension joins, so hot keys do not skew them.
Products or cities with the same name are grouped together, and null names form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shoptrail.functions.actions import (
    is_product_click,
    count_by_kind,
    distinct_product_ids,
)
from shoptrail.functions.text import percent
from shoptrail.operators.categories import COUNT_COLUMNS, count_sum_exprs
from shoptrail.operators.joins import join_lookup, with_group_totals
from shoptrail.operators.ranking import top_k_with_ties, with_rank

# Label ("other") for the cities that are not listed individually in the published remark.
OTHER_CITIES_LABEL = "其他"
AREA_PRODUCT_KEYS = ("area", "product_name")


def product_clicks(actions: DataFrame) -> DataFrame:
    """Filter to actions that reference a clicked product, regardless of kind."""
    return actions.filter(is_product_click())


def with_city_and_product(
    clicks: DataFrame, cities: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Add `city_name`, `area` and `product_name`, with one row per match in either dimension."""
    product_names = catalogue.select(
        col("product_id").alias("click_product_id"), "product_name"
    )
    return clicks.join(cities, "city_id").join(product_names, "click_product_id")


def count_clicks_by_city(
    actions: DataFrame, cities: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count product clicks per area, product name and city name."""
    counts = product_clicks(actions).groupBy("city_id", "click_product_id").count()
    return (
        with_city_and_product(counts, cities, catalogue)
        .groupBy(*AREA_PRODUCT_KEYS, "city_name")
        .agg(F.sum("count").alias("click_count"))
    )


def sum_clicks_by_area(city_counts: DataFrame) -> DataFrame:
    """Roll up `count_clicks_by_city` output to area and product name."""
    return city_counts.groupBy(*AREA_PRODUCT_KEYS).agg(
        F.sum("click_count").alias("click_count")
    )


def area_ranks(city_counts: DataFrame) -> DataFrame:
    """Rank product names by clicks within each area, from `count_clicks_by_city` output."""
    return with_rank(
        sum_clicks_by_area(city_counts), ["area"], "click_count", "click_rank"
    )


def city_shares(city_counts: DataFrame) -> DataFrame:
    """Compute each named city's click share per area and product, from `count_clicks_by_city`."""
    total = F.sum("click_count").over(Window.partitionBy(*AREA_PRODUCT_KEYS))
    named_cities = city_counts.filter(col("city_name").isNotNull())
    return named_cities.withColumn("share", col("click_count") / total)


def build_city_remarks(
    city_counts: DataFrame,
    group_keys: Sequence[str] = AREA_PRODUCT_KEYS,
    max_cities: int = 2,
    other_label: str = OTHER_CITIES_LABEL,
) -> DataFrame:
    """Sum clicks per group and format the city breakdown, as in `a:50.00%,b:25.00%,其他:25.00%`.

    `city_counts` has one row per group and city. Clicks with a null city name count towards
    `click_count` but not towards the shares. The remainder is computed by subtracting each share
    from 1 in turn, so floating-point error can make it print as `-.00%`.
    """
    clicks = when(col("city_name").isNotNull(), col("click_count"))
    sort_key = when(clicks.isNotNull(), struct((-clicks).alias("lead"), "city_name"))
    summary = city_counts.groupBy(*group_keys).agg(
        F.sum("click_count").alias("click_count"),
        F.sum(clicks).alias("named_clicks"),
        F.slice(sort_array(collect_list(sort_key)), 1, max_cities).alias("leaders"),
    )

    def compute_share(city: Column) -> Column:
        return -city.lead / col("named_clicks")

    def format_entry(name: Column, ratio: Column) -> Column:
        return concat(name, lit(":"), percent(ratio))

    city_entries = transform(
        "leaders", lambda city: format_entry(city.city_name, compute_share(city))
    )
    other_share = aggregate(
        "leaders", lit(1.0), lambda acc, city: acc - compute_share(city)
    )
    remark = concat_ws(",", city_entries, format_entry(lit(other_label), other_share))
    return summary.select(*group_keys, "click_count", remark.alias("remark"))


def top_products_per_area(city_counts: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most clicked product names per area, including ties, with city remarks."""
    top_products = top_k_with_ties(
        sum_clicks_by_area(city_counts), ["area"], "click_count", k, "click_rank"
    )
    return build_city_remarks(
        join_lookup(
            city_counts,
            top_products.select(*AREA_PRODUCT_KEYS),
            AREA_PRODUCT_KEYS,
            "left_semi",
        )
    )


def compute_traffic_rollup(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count conformed actions and exact distinct users per city, per area and in total."""
    location_keys = ["area", "city_id", "city_name"]
    level = (
        when(grouping("city_id") == 0, "city")
        .when(grouping("area") == 0, "area")
        .otherwise("total")
    )
    user_counts = actions.groupBy("city_id", "user_id").agg(
        count("*").alias("rows"), *count_by_kind()
    )
    return (
        join_lookup(user_counts, cities, ["city_id"])
        .groupingSets([location_keys, ["area"], []], *location_keys)
        .agg(
            level.alias("level"),
            F.sum("rows").alias("action_count"),
            *count_sum_exprs(),
            count_distinct("user_id").alias("user_count"),
        )
        .select("level", *location_keys, "action_count", *COUNT_COLUMNS, "user_count")
    )


def compute_seller_shares(
    actions: DataFrame, cities: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute each seller type's click and paid item shares per area, from conformed actions."""
    clicks = product_clicks(actions).select(
        "city_id", col("click_product_id").alias("product_id"), lit(False).alias("paid")
    )
    paid_items = actions.filter(col("kind") == "pay").select(
        "city_id",
        explode(distinct_product_ids()).alias("product_id"),
        lit(True).alias("paid"),
    )
    counts = (
        clicks.unionByName(paid_items)
        .groupBy("city_id", "product_id")
        .agg(count_if(~col("paid")).alias("clicks"), count_if("paid").alias("items"))
    )
    seller_counts = (
        join_lookup(join_lookup(counts, cities, ["city_id"]), catalogue, ["product_id"])
        .groupBy("area", "extend_info")
        .agg(F.sum("clicks").alias("click_count"), F.sum("items").alias("paid_items"))
    )
    return with_group_totals(
        seller_counts, ["area"], clicks="click_count", items="paid_items"
    ).select(
        *seller_counts.columns,
        try_divide("click_count", "clicks").alias("click_share"),
        try_divide("paid_items", "items").alias("paid_share"),
    )
