"""Product analytics jobs covering searches, clicks, orders and payments."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.mining.baskets import find_product_pairs
from shoptrail.operators import products, searches
from shoptrail.plans.inputs import Shop


def search_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute product clicks to search terms to measure how well each term performs."""
    return searches.attribute_clicks_to_terms(Shop(spark, data_dir).actions())


def product_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per catalogue product, including those with no activity."""
    shop = Shop(spark, data_dir)
    return products.compute_funnel_counts(shop.actions(), shop.catalogue())


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, and compute their lift."""
    return find_product_pairs(Shop(spark, data_dir).actions())


def order_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ordered product to its payment within 24 hours, leaving nulls if abandoned."""
    return products.match_payments(Shop(spark, data_dir).actions())


def next_clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often clicked immediately after each product."""
    return products.top_next_products(Shop(spark, data_dir).actions())
