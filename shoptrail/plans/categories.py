"""Category popularity overall, by day, by customer segment and by saved condition."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import bans, categories, conditions
from shoptrail.operators.cohorts import CohortBounds
from shoptrail.plans.inputs import STANDARD_COHORT, Shop
from shoptrail.sources.scratch import materialize


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category, with the conversion rates between them."""
    counts = categories.count_by_category(Shop(spark, data_dir).actions())
    return categories.with_conversion_rates(counts)


def daily_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per day, with each one's rank on the previous day."""
    return categories.daily_top_categories(Shop(spark, data_dir).actions())


def segment_category_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 categories per age band, gender and occupation."""
    shop = Shop(spark, data_dir)
    return categories.segment_top_categories(shop.actions(), shop.users())


def unbanned_category_top10(
    spark: SparkSession, data_dir: str, bounds: CohortBounds = STANDARD_COHORT
) -> DataFrame:
    """Return the cohort's top 10 categories excluding banned users, with excluded click counts."""
    shop = Shop(spark, data_dir)
    banned = bans.banned_users(
        bans.count_daily_clicks(shop.ad_clicks()), shop.manual_bans()
    )
    return categories.top_categories_excluding_banned(shop.cohort(bounds), banned)


def condition_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions, sessions and users that match each saved condition."""
    shop = Shop(spark, data_dir)
    return conditions.compute_cohort_sizes(
        shop.actions(), shop.users(), shop.conditions()
    )


def condition_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories for each saved condition's cohort."""
    shop = Shop(spark, data_dir)
    return conditions.top_categories_per_condition(
        shop.actions(), shop.users(), shop.conditions()
    )


def condition_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most active sessions in each of the top 10 categories per saved condition."""
    shop = Shop(spark, data_dir)
    inputs = shop.actions(), shop.users(), shop.conditions()
    top_categories = materialize(
        conditions.top_categories_per_condition(*inputs), "top_categories"
    )
    return conditions.top_sessions_per_condition(*inputs, top_categories)
