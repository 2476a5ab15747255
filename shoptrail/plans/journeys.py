"""Page navigation, funnel and session analysis jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.flows import PURCHASE_FUNNEL
from shoptrail.operators import conditions, dwell, sessions, trails
from shoptrail.operators.cohorts import CohortBounds
from shoptrail.plans.inputs import STANDARD_COHORT, Shop
from shoptrail.sources.warehouse import Warehouse


def page_move_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page-to-page transition and compute its share of the source page's visits."""
    return trails.move_rates(trails.select_page_events(Shop(spark, data_dir).actions()))


def condition_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step conversion rates for each saved condition's page flow and cohort."""
    shop = Shop(spark, data_dir)
    return conditions.conversion_per_condition(
        shop.actions(), shop.users(), shop.conditions()
    )


def ordered_page_funnel(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the sessions that reach each funnel stage in order, allowing intervening pages."""
    return trails.compute_ordered_funnel(Shop(spark, data_dir).actions(), flow)


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent paths of three consecutive pages."""
    return trails.top_paths(Shop(spark, data_dir).actions())


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and dwell time per page."""
    return dwell.compute_page_engagement(Shop(spark, data_dir).actions())


def session_summary(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write each session's time span, entry and exit pages, and action counts to `sessions`."""
    summary = sessions.summarize_sessions(Shop(spark, data_dir).actions())
    return Warehouse.open(spark, database).replace("sessions", summary)


def session_length_histogram(
    spark: SparkSession, data_dir: str, bounds: CohortBounds = STANDARD_COHORT
) -> DataFrame:
    """Bin the cohort's sessions by action count, and count those with an order in each bin."""
    return sessions.compute_length_histogram(Shop(spark, data_dir).cohort(bounds))
