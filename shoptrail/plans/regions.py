"""Product, traffic, seller and search metrics by sales area and city."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import regions, searches
from shoptrail.plans.inputs import Shop


def _count_clicks_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return regions.count_clicks_by_city(
        shop.raw_actions(), shop.cities(), shop.catalogue()
    )


def area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per area and product name."""
    return regions.sum_clicks_by_area(_count_clicks_by_city(spark, data_dir))


def area_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product names by click count within each area."""
    return regions.area_ranks(_count_clicks_by_city(spark, data_dir))


def city_click_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of the clicks per area and product."""
    return regions.city_shares(_count_clicks_by_city(spark, data_dir))


def city_remark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the remark summarizing the top two cities for each area and product."""
    return regions.build_city_remarks(_count_clicks_by_city(spark, data_dir))


def area_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions and distinct users per city, with area subtotals and a grand total."""
    shop = Shop(spark, data_dir)
    return regions.compute_traffic_rollup(shop.actions(), shop.cities())


def seller_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller type's share of clicks and paid items per area."""
    shop = Shop(spark, data_dir)
    return regions.compute_seller_shares(
        shop.actions(), shop.cities(), shop.catalogue()
    )


def area_search_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 search terms in each area."""
    shop = Shop(spark, data_dir)
    return searches.top_terms_per_area(shop.actions(), shop.cities())
