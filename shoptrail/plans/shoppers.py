"""User activity jobs: sessionization, daily activity, retention and profiles."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import users
from shoptrail.plans.inputs import Shop
from shoptrail.sources.warehouse import Warehouse


def user_visits_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions by inactivity gaps over 30 minutes instead of session id."""
    return users.sessionize_visits(Shop(spark, data_dir).actions())


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of active, new, paying and rolling 7-day active users."""
    return users.compute_daily_activity(Shop(spark, data_dir).actions())


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for users grouped by first active date."""
    return users.compute_retention(Shop(spark, data_dir).actions())


def user_activity_profile(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the `user_profiles` table: recency, activity, top category and most frequent city."""
    shop = Shop(spark, data_dir)
    profiles = users.build_activity_profiles(shop.actions(), shop.users())
    return Warehouse.open(spark, database).replace("user_profiles", profiles)
