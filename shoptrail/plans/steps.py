"""Individual steps of the report and blacklist pipelines, exposed as standalone jobs.

Use them to trace an unexpected metric back to its source rows, or to feed tools that need an
intermediate result rather than a finished report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.functions.actions import matching_category_ids
from shoptrail.functions.ads import CLICK_FIELDS, counter_key, location_key
from shoptrail.functions.flows import PURCHASE_FUNNEL, step_label, step_source
from shoptrail.functions.text import percent
from shoptrail.operators import (
    ad_log,
    bans,
    categories,
    cohorts,
    ranking,
    regions,
    trails,
)
from shoptrail.operators.actions import LIST_COLUMNS
from shoptrail.operators.cohorts import CohortBounds
from shoptrail.operators.conditions import condition_steps
from shoptrail.plans.inputs import STANDARD_COHORT, Shop
from shoptrail.plans.reports import with_task_id

_ACTION_COLUMNS = ("session_id", "user_id", "action_time", "page_id")


def _load_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return trails.select_page_events(Shop(spark, data_dir).actions())


def _collect_top_category_ids(actions: DataFrame) -> list[str]:
    return [row.category_id for row in categories.top_categories(actions).collect()]


def filter_date_range(
    spark: SparkSession, data_dir: str, bounds: CohortBounds = STANDARD_COHORT
) -> DataFrame:
    """Filter all users' actions to the cohort's date range."""
    return cohorts.filter_by_date_range(Shop(spark, data_dir).raw_actions(), bounds)


def filter_age_range(
    spark: SparkSession, data_dir: str, bounds: CohortBounds = STANDARD_COHORT
) -> DataFrame:
    """Filter user rows to the cohort's age range."""
    return cohorts.filter_by_age_range(Shop(spark, data_dir).users(), bounds)


def join_action_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join actions to registered users, returning each action once per matching user row."""
    shop = Shop(spark, data_dir)
    return cohorts.join_known_users(shop.raw_actions(), shop.users())


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each action as click, order, pay or none."""
    return Shop(spark, data_dir).actions().select(*_ACTION_COLUMNS, "kind")


def split_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's four comma-separated id lists as arrays."""
    return Shop(spark, data_dir).actions().select("session_id", *LIST_COLUMNS)


def explode_action_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode actions into one row per category occurrence."""
    exploded = categories.explode_categories(Shop(spark, data_dir).actions())
    return exploded.select("category_id", "kind", "session_id")


def filter_by_categories(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Return actions that reference any category in `wanted` (default: the top 10)."""
    actions = Shop(spark, data_dir).actions()
    wanted = _collect_top_category_ids(actions) if wanted is None else wanted
    return categories.touching(actions, wanted).select(*_ACTION_COLUMNS, "kind")


def intersect_id_lists(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Intersect the category ids of each order and payment with `wanted` (default: the top 10)."""
    actions = Shop(spark, data_dir).actions()
    wanted = _collect_top_category_ids(actions) if wanted is None else wanted
    return actions.filter(col("kind").isin("order", "pay")).select(
        *_ACTION_COLUMNS, "kind", matching_category_ids(wanted).alias("category_ids")
    )


def top_k_global(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` categories across all actions, with no cohort filter."""
    return categories.top_categories(Shop(spark, data_dir).actions(), k)


def stamp_task_id(
    spark: SparkSession, data_dir: str, task_id: str | None = None
) -> DataFrame:
    """Return the counts for all categories, tagged with the run's task id."""
    return with_task_id(
        categories.count_by_category(Shop(spark, data_dir).actions()), task_id
    )


def semi_join_top_categories(
    spark: SparkSession, data_dir: str, bounds: CohortBounds = STANDARD_COHORT
) -> DataFrame:
    """Return the cohort's actions in its top 10 categories, one row per action and category."""
    cohort = Shop(spark, data_dir).cohort(bounds)
    exploded = categories.explode_selected_categories(
        cohort, categories.top_categories(cohort)
    )
    return exploded.select("category_id", "kind", "session_id", "weight")


def category_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per category and session."""
    exploded = categories.explode_categories(
        Shop(spark, data_dir).actions(), once_per_action=True
    )
    return categories.count_by_session(exploded)


def top_k_per_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the most active sessions, at most `k` per category."""
    return categories.top_sessions_from_counts(
        category_session_counts(spark, data_dir), k
    )


def filter_flow_pages(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PURCHASE_FUNNEL
) -> DataFrame:
    """Filter actions to the pages in a funnel."""
    return trails.filter_by_pages(Shop(spark, data_dir).actions(), flow).select(
        *_ACTION_COLUMNS
    )


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per page; these are the conversion rate denominators."""
    return trails.count_page_visits(Shop(spark, data_dir).actions())


def session_page_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions per session."""
    return trails.session_moves(_load_page_events(spark, data_dir))


def filter_flow_steps(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PURCHASE_FUNNEL
) -> DataFrame:
    """Filter each session's page transitions to the steps of a funnel."""
    return trails.on_flow(session_page_moves(spark, data_dir), flow)


def step_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each session's transitions as `a->b` and extract the source page from the label."""
    label = step_label(col("page_id"), col("next_page_id"))
    return session_page_moves(spark, data_dir).select(
        "session_id",
        label.alias("page_flow"),
        step_source(label).alias("source_page_id"),
        "moves",
    )


def join_step_visits(
    spark: SparkSession,
    data_dir: str,
    bounds: CohortBounds = STANDARD_COHORT,
    flow: Sequence[int] = PURCHASE_FUNNEL,
) -> DataFrame:
    """Return the transition and visit counts used to compute the cohort's conversion rates."""
    rates = trails.move_rates(
        trails.select_page_events(Shop(spark, data_dir).cohort(bounds))
    )
    return trails.on_flow(rates, flow).select("page_flow", "moves", "visits")


def page_step_counts(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count transitions for each funnel step across all actions."""
    steps = trails.on_flow(
        trails.count_transitions(_load_page_events(spark, data_dir)), flow
    )
    return steps.groupBy("page_id", "next_page_id").agg(F.sum("rows").alias("moves"))


def flow_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every saved funnel's steps with site-wide transition counts, to find unused steps."""
    steps = condition_steps(Shop(spark, data_dir).conditions())
    transitions = trails.move_rates(_load_page_events(spark, data_dir)).select(
        "page_id", "next_page_id", "moves"
    )
    step_counts = steps.join(transitions, ["page_id", "next_page_id"], "left").fillna(
        0, "moves"
    )
    return step_counts.select(*steps.columns, "moves")


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every site-wide page transition rate as a percentage, as in the reports."""
    rates = trails.move_rates(_load_page_events(spark, data_dir))
    return rates.select("page_flow", percent(col("rate")).alias("conversion_rate"))


def filter_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw actions to those with a clicked product id."""
    return regions.product_clicks(Shop(spark, data_dir).raw_actions())


def join_click_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks counted by the area report, joined to the city and product dimensions."""
    shop = Shop(spark, data_dir)
    clicks = regions.product_clicks(shop.raw_actions()).select(
        "city_id", "click_product_id"
    )
    return regions.with_city_and_product(
        clicks, shop.cities(), shop.catalogue()
    ).select("city_id", "city_name", "area", "product_name", "click_product_id")


def top_k_with_ties(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` products by clicks in each area, including ties."""
    shop = Shop(spark, data_dir)
    by_city = regions.count_clicks_by_city(
        shop.raw_actions(), shop.cities(), shop.catalogue()
    )
    totals = regions.sum_clicks_by_area(by_city)
    return ranking.top_k_with_ties(totals, ["area"], "click_count", k, "click_rank")


def parse_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five parsed fields of each valid ad click."""
    return Shop(spark, data_dir).ad_clicks().select("message_id", *CLICK_FIELDS)


def encode_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid ad click to the log line format used for publishing."""
    return ad_log.encode_clicks(Shop(spark, data_dir).ad_clicks()).select(
        "message_id", "value"
    )


def ad_click_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day on which each ad click is counted."""
    return Shop(spark, data_dir).ad_clicks().select("message_id", "ts", "day")


def ad_click_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the string keys of the two counters that each ad click increments."""
    keys = counter_key().alias("counter_key"), location_key().alias("export_key")
    return Shop(spark, data_dir).ad_clicks().select("message_id", *keys)


def anti_join_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad clicks from users who are not on the manual blacklist."""
    shop = Shop(spark, data_dir)
    clicks = bans.exclude_banned_users(shop.ad_clicks(), shop.manual_bans())
    return clicks.select("message_id", *CLICK_FIELDS)
