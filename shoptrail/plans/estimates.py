"""Jobs that estimate audience sizes, quantiles and frequent terms from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import dwell, sketches
from shoptrail.plans.inputs import Shop
from shoptrail.sources.warehouse import Warehouse


def approx_category_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per category and day."""
    return sketches.estimate_category_visitors(Shop(spark, data_dir).actions())


def approx_ad_reach(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Store one sketch per day and ad, and estimate daily and weekly reach from those alone."""
    summaries = sketches.build_daily_ad_summaries(Shop(spark, data_dir).ad_clicks())
    return sketches.estimate_ad_reach(
        Warehouse.open(spark, database).replace("ad_summaries", summaries)
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of dwell time per page and day."""
    return dwell.compute_daily_dwell_quantiles(Shop(spark, data_dir).actions())


def approx_heavy_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for heavy hitters: terms that account for at least 0.2% of searches."""
    return sketches.estimate_frequent_search_terms(Shop(spark, data_dir).actions())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories, for cross-promotion."""
    return sketches.estimate_audience_overlaps(Shop(spark, data_dir).actions())
